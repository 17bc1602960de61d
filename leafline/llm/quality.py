"""Keep documents that read like trusted text: fixed rules, then a likelihood ratio.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials
over the buckets, one of trusted documents and one of the whole raw corpus, give
each bucket a log-likelihood ratio. A document's score is the mean over its words
and pairs, so long and short texts compare, and a fixed threshold decides. A few
insults hardly move that mean, so words that mark toxic documents are learned
from labels, and texts with several of them get a low score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.frames import own_column, staged
from leafline.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Size of the hashed feature space; the score table has one number for each.
BUCKETS = 1 << 14
#: Labelled documents of a kind, trusted or toxic, that are learned from, at most.
TRUSTED_DOCUMENTS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Added to the counts of each bucket, so that a small trusted distribution says little instead of something wrong.
SMOOTHING = 20
#: Mean log-likelihood ratio from which a document is kept; good documents that the table was not fitted on score higher.
MIN_SCORE = -0.08

#: A toxic word is in at least so many labelled toxic texts, and in so many times the share of trusted ones.
MIN_TOXIC_TEXTS = 4
MIN_TOXIC_RATIO = 20
#: Different toxic words from which a text is toxic, and the highest score it can get.
MIN_TOXIC_WORDS = 2
TOXIC_SCORE = -1.0


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; null texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _grams(words: str) -> Column:
    """Buckets of the words and of each word with its follower (a line end stands after the last)."""

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    return F.concat(F.transform(words, lambda w: bucket(w)),
                    F.transform(words, lambda w, i: bucket(w, F.coalesce(F.get(words, i + 1), F.lit("\n")))))


def _some(ids: DataFrame) -> DataFrame:
    """The first TRUSTED_DOCUMENTS distinct doc_ids by hash."""
    return ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS)


def _bucket_counts(texts: DataFrame, name: str) -> DataFrame:
    words = texts.select("text").distinct().select(split_words(F.col("text")).alias("words"))
    return words.select(F.explode(_grams("words")).alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))


def bucket_scores(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket, score``: smoothed log-likelihood ratio of trusted to raw text, for every bucket.

    ``trusted`` holds the doc_ids of known good documents; the first
    TRUSTED_DOCUMENTS of them by hash are used. Raw counts cover all of ``docs``.
    Each distinct text counts once in either, so copies do not make a text look untrusted.
    """
    some = staged(_some(trusted), "trusted-ids")
    good = _bucket_counts(docs.join(F.broadcast(some), "doc_id", "left_semi"), "good")
    raw = _bucket_counts(docs, "raw")
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = staged(every.join(raw, "bucket", "left").join(good, "bucket", "left").na.fill(0), "bucket-counts")
    total = counts.agg(F.sum("good"), F.sum("raw")).first()
    # What the trusted texts would count if they were like all others.
    expected = F.col("raw") * F.lit(total[0] / max(total[1], 1))
    return counts.select("bucket", F.log((F.col("good") + SMOOTHING) / (expected + SMOOTHING)).alias("score"))


def toxic_words(docs: DataFrame, trusted: DataFrame, toxic: DataFrame) -> list[str]:
    """Words that are much more common in the texts of ``toxic`` than in those of ``trusted`` (both hold doc_ids).

    All of them count; TRUSTED_DOCUMENTS bounds the texts that they come from.
    """
    ids = staged(_some(toxic).withColumn("toxic", F.lit(True)).union(_some(trusted).withColumn("toxic", F.lit(False))), "labelled-ids")
    texts = staged(docs.join(F.broadcast(ids), "doc_id").select("toxic", "text").distinct(), "labelled-texts")
    n_toxic, n_trusted = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    words = texts.select("toxic", F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    ratio = F.col("bad") / F.lit(n_toxic + 1) / ((F.col("good") + 1) / F.lit(n_trusted + 1))
    found = counts.where((F.col("bad") >= MIN_TOXIC_TEXTS) & (ratio >= MIN_TOXIC_RATIO))
    return [r["word"] for r in found.orderBy(F.desc("bad"), "word").collect()]


def _repeated_starts(order: str) -> Column:
    """Where the windows start that share their hash with a neighbour in ``order``, which is sorted by hash."""
    twice = F.filter(order, lambda x, k: F.coalesce(F.get(order, k + 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.when(k > 0, F.get(order, k - 1)["h"]) == x["h"], F.lit(False)))
    return F.array_sort(F.transform(twice, lambda x: x["i"]))


def judge(docs: DataFrame, scores: DataFrame, into: str, toxic: Sequence[str] = ()) -> DataFrame:
    """``docs`` with a struct ``into``: the counts of the fixed rules, score, base_failed and kept.

    Every row is judged on its own whole text; null texts have no words and fail.
    Texts with MIN_TOXIC_WORDS different words of ``toxic`` score TOXIC_SCORE at most.
    """
    # The score table has a fixed size, so it travels as a constant array inside the plan.
    table = F.split(F.lit(",".join(repr(r["score"]) for r in scores.orderBy("bucket").collect())), ",").cast("array<double>")
    words, grams, hashes, order, spots, n = (own_column(c) for c in ("words", "grams", "hashes", "order", "spots", "n"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn(words, split_words(F.col("text"))).withColumn(n, F.size(words).cast("long"))
    starts = F.when(F.col(n) >= WINDOW_WORDS, F.sequence(F.lit(0), (F.col(n) - WINDOW_WORDS).cast("int"))).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn(hashes, F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)])))
    # Most texts repeat no window, which a set of the hashes shows without sorting.
    numbered = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    rows = rows.withColumn(order, F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.array_sort(numbered)))
    rows = rows.withColumn(spots, _repeated_starts(order))
    covered = F.aggregate(F.transform(spots, lambda s, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(spots, k + 1) - s, F.lit(WINDOW_WORDS)))),
                          F.lit(0).cast("long"), lambda a, x: a + x)
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    rows = rows.withColumn(grams, _grams(words))
    score = F.try_divide(F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(table, g)), F.size(grams))
    if toxic:
        insults = F.array_intersect(words, F.split(F.lit(" ".join(toxic)), " "))
        score = F.least(score, F.when(F.size(insults) >= MIN_TOXIC_WORDS, F.lit(TOXIC_SCORE)))  # least() skips nulls
    rows = rows.withColumn(into, F.struct(
        F.col(n).alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), score.alias("score")))
    bad = (F.col(into)["n_words"] < MIN_WORDS) | (100 * F.col(into)["n_repeat_words"] > MAX_REPEATED_PERCENT * F.col(into)["n_words"])
    rows = rows.withColumn(into, F.col(into).withField("base_failed", bad))
    kept = ~F.col(into)["base_failed"] & (F.coalesce(F.col(into)["score"], F.lit(float("-inf"))) >= MIN_SCORE)
    return rows.withColumn(into, F.col(into).withField("kept", kept)).select(*[c for c in docs.columns if c != into], into)


def trusted_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return read_table(spark, base_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def toxic_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents labelled as toxic but good otherwise, so that they differ from trusted ones in that alone."""
    return read_table(spark, base_dir, "labels").where("quality = 1 AND toxic = 1").select("doc_id")


def judged(docs: DataFrame, trusted: DataFrame, into: str, toxic: DataFrame | None = None) -> DataFrame:
    """Learn scores, and toxic words if ``toxic`` holds the doc_ids of toxic documents, from ``docs`` and judge them."""
    texts = docs.select("doc_id", "text")
    return judge(docs, bucket_scores(texts, trusted), into, [] if toxic is None else toxic_words(texts, trusted, toxic))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    quality = judged(docs, trusted_ids(spark, base_dir), "quality", toxic_ids(spark, base_dir))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return quality.select("doc_id", *[F.col(f"quality.{c}") for c in columns])
