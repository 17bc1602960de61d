"""Find benchmark passages in training documents with a positional inverted index.

A passage is a window of 13 consecutive words of a benchmark item. The index
stores where training texts hold the rarest words of each window. Shifting each
posting by its word's place in the item gives the alignment of text and item that
it speaks for; alignments on which the rare words of a window agree are compared
word by word. Items whose rare words lie close to such an alignment, without a
whole window that is equal, are near matches. Frequent words are never indexed unless a window has no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.frames import content_key, staged, using
from leafline.sources.tables import read_table

WINDOW_WORDS = 13
#: Rarest words of a window that have to agree before its text is compared.
RARE_WORDS = 2
#: Words by which rare words may drift from their places in an item and still be near.
NEAR_WORDS = 8
#: Words of a text that one alignment is compared with at a time.
BLOCK_WORDS = 512
#: A document is contaminated when at least one word in so many is part of a passage.
CONTAMINATED_SHARE = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column | str) -> Column:
    """Runs of ASCII letters and digits and all other non-ASCII characters, with A-Z in lower case; null gives none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    # Splitting at the ASCII characters between words is several times faster than matching the words.
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_words(items: DataFrame) -> DataFrame:
    """``item, words, width`` of each distinct item text: its words and the length of its windows."""
    words = items.select(words_of("text").alias("words")).where(F.size("words") > 0).distinct()
    return words.select(content_key(F.array_join("words", " ")).alias("item"), "words", F.least(F.lit(WINDOW_WORDS), F.size("words")).alias("width"))


def rare_words(items: DataFrame, texts: DataFrame) -> DataFrame:
    """``item, place, term``: the places in each item that the index is searched for.

    Every window gives its RARE_WORDS rarest places by how often the term occurs
    in ``texts``. Windows with a term that never occurs there are left out.
    """
    places = staged(items.select("item", "width", F.size("words").alias("n"), F.posexplode("words").alias("place", "term")), "item-terms")
    terms = staged(places.select("term").distinct(), "benchmark-terms")
    counts = texts.select(F.explode(words_of("text")).alias("term")).join(terms, "term").groupBy("term").agg(F.count("*").alias("n_texts"))
    counted = places.join(staged(counts, "term-counts"), "term", "left").na.fill(0, ["n_texts"])
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("width") + 1), F.least(F.col("place"), F.col("n") - F.col("width")))
    windows = counted.select("item", F.explode(starts).alias("start"), F.struct("n_texts", "place", "term").alias("word"))
    ranked = windows.groupBy("item", "start").agg(F.sort_array(F.collect_list("word")).alias("words")).where(F.col("words")[0]["n_texts"] > 0)
    return ranked.select("item", F.explode(F.slice("words", 1, RARE_WORDS)).alias("word")).select("item", "word.place", "word.term").distinct()


def build_index(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, blob, position`` of the given terms in distinct texts, kept in the shared folder."""
    words = texts.select(content_key("text").alias("blob"), F.posexplode(words_of("text")).alias("position", "term"))
    return staged(words.join(terms, "term").select("term", "blob", "position").distinct(), "word-index")


def _shifted(index: DataFrame, rare: DataFrame) -> DataFrame:
    """Postings of an item's rare words, moved back by their places in the item."""
    return index.join(rare, "term").select("blob", "item", "place", (F.col("position") - F.col("place")).alias("shift"))


def near_matches(shifted: DataFrame, rare: DataFrame) -> DataFrame:
    """``blob, item`` where at least half of an item's rare words, and two, stand within NEAR_WORDS of one alignment.

    Shifts fall into two rows of overlapping bands, so any two that are close share a band.
    """
    bands = F.array(*[F.floor((F.col("shift") + k * NEAR_WORDS) / (2 * NEAR_WORDS)) * 2 + k for k in (0, 1)])
    met = shifted.select("blob", "item", "place", F.explode(bands).alias("band")).groupBy("blob", "item", "band").agg(F.size(F.collect_set("place")).alias("met"))
    wanted = rare.groupBy("item").agg(F.count_distinct("place").alias("wanted"))
    return met.join(wanted, "item").where((F.col("met") >= 2) & (2 * F.col("met") >= F.col("wanted"))).select("blob", "item").distinct()


def _alignments(shifted: DataFrame, items: DataFrame) -> DataFrame:
    """``blob, item, shift`` where enough rare words of an item stand in the same relation in a text."""
    agreed = shifted.groupBy("blob", "item", "shift").agg(F.count("*").alias("n")).join(items.select("item", "width"), "item")
    return agreed.where(F.col("n") >= F.least(F.lit(RARE_WORDS), F.col("width"))).select("blob", "item", "shift")


def word_blocks(texts: DataFrame) -> DataFrame:
    """``blob, block, held``: the words of each text in blocks, each long enough for the windows that start in it."""
    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - 1), F.lit(BLOCK_WORDS))
        return F.transform(starts, lambda s: F.slice(words, s + 1, BLOCK_WORDS + WINDOW_WORDS - 1))

    return texts.select("blob", F.posexplode(using(words_of("text"), cut)).alias("block", "held"))


def find_passages(texts: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact and near matches of items in texts.

    The first frame, ``blob, item, starts, width``, says where whole windows of an item occur, by word
    position; the second is that of :func:`near_matches`, which includes most of the exact ones.
    """
    rare = staged(rare_words(items, texts), "rare-words")
    index = build_index(texts, staged(rare.select("term").distinct(), "rare-terms"))
    shifted = _shifted(index, rare)
    aligned = staged(_alignments(shifted, items), "alignments")
    hit = staged(aligned.select("blob").distinct(), "hit-texts")
    held = texts.select(content_key("text").alias("blob"), "text").join(hit, "blob", "left_semi").dropDuplicates(["blob"])
    n_windows = F.size("words") - F.col("width")
    # An alignment meets only the blocks of the text that its windows start in.
    spots = [F.floor(F.greatest(F.lit(0), F.col("shift") + at) / BLOCK_WORDS).cast("int") for at in (F.lit(0), n_windows)]
    wanted = aligned.join(items, "item").where(F.col("shift") + n_windows >= 0).withColumn("block", F.explode(F.sequence(*spots)))
    both = wanted.join(word_blocks(held), ["blob", "block"]).withColumn("offset", F.col("block") * BLOCK_WORDS - F.col("shift"))
    first, last = F.greatest(F.lit(0), F.col("offset")), F.least(n_windows, F.col("offset") + BLOCK_WORDS - 1)
    part = F.slice("held", first - F.col("offset") + 1, last - first + F.col("width"))
    beside = both.select("blob", "item", "shift", "width", "words", first.alias("first"), last.alias("last"), part.alias("part"))
    same = F.filter(F.sequence("first", "last"), lambda s: F.slice("part", s - F.col("first") + 1, F.col("width")) == F.slice("words", s + 1, F.col("width")))
    found = beside.withColumn("starts", same).where(F.size("starts") > 0)
    exact = found.select("blob", "item", F.transform("starts", lambda s: s + F.col("shift")).alias("starts"), "width")
    return exact, near_matches(shifted, rare)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each row of ``docs`` (``doc_id, text``) comes from ``benchmark`` (``item_id, text``).

    Gives ``doc_id, n_words, n_hit`` (words inside passages), ``n_items`` and
    ``items`` (ids of the items they come from, as sorted text), ``n_near`` (further
    item texts that nearly match) and ``contaminated``, which near matches do not affect.
    Null texts have no words. Items without an id count for ``n_hit`` only;
    copies of a text share one search.
    """
    texts = docs.select("text")
    items = staged(item_words(benchmark), "benchmark-items")
    exact, near = find_passages(texts, items)
    found = staged(exact, "passages")
    close = near.join(found.select("blob", "item").distinct(), ["blob", "item"], "left_anti").groupBy("blob").agg(F.count("*").alias("n_near"))
    names = benchmark.select(content_key(F.array_join(words_of("text"), " ")).alias("item"), F.col("item_id").cast("string").alias("item_id")).distinct()
    named = found.select("blob", "item").distinct().join(names, "item").groupBy("blob").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    spans = found.select("blob", F.explode("starts").alias("start"), "width").groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", "width"))).alias("spans"))
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    union = F.aggregate("spans", begin, lambda a, s: F.struct(
        F.greatest(a["end"], s["start"] + s["width"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0), s["start"] + s["width"] - F.greatest(a["end"], s["start"]))).alias("n")), lambda a: a["n"])
    hits = staged(spans.select("blob", union.alias("n_hit")).join(named, "blob", "left").join(close, "blob", "full"), "contaminated-texts")
    rows = docs.select("doc_id", content_key("text").alias("blob"), F.size(words_of("text")).cast("long").alias("n_words")).join(hits, "blob", "left")
    rows = rows.withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        ((F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents. Rows without a doc_id stay."""
    bad = contamination(docs.select("doc_id", "text"), benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(staged(bad, "contaminated-ids"), "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")
