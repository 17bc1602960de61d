"""Find secrets with an incremental ledger of scanned texts.

Every text is addressed by its SHA-256. A ledger table records which texts were
scanned under which version of the rules, with the spans found. A run scans only
texts that the ledger lacks for the current version, appends them, and joins the
findings back to every document holding the text. Copies, old versions and
unchanged documents are therefore never scanned twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leafline.llm.frames import content_key, own_column, path_exists, staged, using
from leafline.sources.tables import read_table
from leafline.workspace import fresh_dir

#: Kind, pattern, the group holding the value (0: the whole match) and the shortest value that counts.
RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Name this anew whenever RULES change, so that every text is scanned again.
RULES_VERSION = "1"
#: Code points of the blocks that a text is masked in.
TEXT_BLOCK = 4096
KINDS = [kind for kind, *_ in RULES]
SPANS = "array<struct<start:bigint,rank:int,end:bigint>>"
LEDGER = f"blob binary, rules string, spans {SPANS}"


def _matches(text: Column, rank: int) -> Column:
    """Each match as (rank, order, code points before it since the last match, width, valid)."""
    _, pattern, group, least = RULES[rank]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))

    def entry(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, pattern, group)
        return F.struct(F.length(gap).cast("long").alias("gap"), F.length(match).cast("long").alias("width"),
                        (F.length(value) >= least).alias("valid"))

    numbered = F.transform(F.zip_with(gaps, found, entry), lambda m, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("nth"), m["gap"].alias("gap"), m["width"].alias("width"), m["valid"].alias("valid")))
    # Most texts hold no match of a kind: one search settles those.
    return F.when(F.regexp_like(text, F.lit(pattern)), numbered).otherwise(F.array().cast(
        "array<struct<rank:int,nth:int,gap:bigint,width:bigint,valid:boolean>>"))


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """``blob, rules, spans`` of each row of ``blob, text``: all valid matches by start, then kind.

    Positions count code points, ends are exclusive. Matches of one kind never
    overlap; a match whose value is too short is dropped but still consumes its text.
    """
    raw = staged(blobs.select("blob", F.concat(*[_matches(F.col("text"), k) for k in range(len(RULES))]).alias("matches")), "secret-matches")
    order = Window.partitionBy("blob", "m.rank").orderBy("m.nth")
    rows = raw.select("blob", F.explode("matches").alias("m")).withColumn("end", F.sum(F.col("m.gap") + F.col("m.width")).over(order))
    spans = rows.where("m.valid").groupBy("blob").agg(F.sort_array(F.collect_list(
        F.struct((F.col("end") - F.col("m.width")).alias("start"), F.col("m.rank").alias("rank"), F.col("end").alias("end")))).alias("spans"))
    return raw.select("blob").join(spans, "blob", "left").select(
        "blob", F.lit(RULES_VERSION).alias("rules"), F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def update_ledger(texts: DataFrame, ledger: str) -> DataFrame:
    """Scan the ``text`` values that the ledger lacks, append them and return the ledger of the current rules.

    ``ledger`` is a folder on shared storage; a missing one starts an empty
    ledger. Null texts count as empty. A run that fails before its append leaves
    the ledger as it was, and the next run scans those texts.
    """
    spark = texts.sparkSession
    blobs = texts.select(content_key("text").alias("blob"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["blob"])
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION)
        blobs = blobs.join(seen.select("blob"), "blob", "left_anti")
    scan_blobs(blobs).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == RULES_VERSION).dropDuplicates(["blob"])


def _findings(docs: DataFrame, ledger: str) -> DataFrame:
    """``blob, spans`` of texts that hold secrets, written first so that joins can split a text with very many copies."""
    return staged(update_ledger(docs, ledger).where(F.size("spans") > 0).select("blob", "spans"), "findings")


def find_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``: spans of (start, rank of the kind, end)."""
    findings = _findings(docs, ledger).select("blob", F.col("spans").alias("secrets"))
    rows = docs.select("doc_id", content_key("text").alias("blob")).join(findings, "blob", "left")
    return rows.select("doc_id", F.coalesce("secrets", F.array().cast(SPANS)).alias("secrets"))


def _kept_parts(findings: DataFrame) -> DataFrame:
    """``blob, parts, rest``: what stands before each secret, and where the text after the last one starts.

    Secrets that overlap an earlier one leave nothing between them.
    """
    spans = findings.select("blob", F.explode("spans").alias("s")).select("blob", "s.start", "s.end", "s.rank")
    earlier = Window.partitionBy("blob").orderBy("start", "rank", "end").rowsBetween(Window.unboundedPreceding, -1)
    after = spans.withColumn("after", F.coalesce(F.max("end").over(earlier), F.lit(0).cast("long")))
    part = F.when(F.col("start") >= F.col("after"), F.struct(F.col("after").alias("start"), F.col("start").alias("end")))
    return after.groupBy("blob").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.max("end").alias("rest"))


def _cut(blocks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` of a text in blocks of TEXT_BLOCK, reading only the blocks between."""
    first = F.floor(start / TEXT_BLOCK).cast("int")
    near = F.slice(blocks, first + 1, F.floor(end / TEXT_BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(near, ""), (start - first * TEXT_BLOCK + 1).cast("int"), (end - start).cast("int"))


def redact_secrets(docs: DataFrame, ledger: str, mask: str = "[REDACTED]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and columns stay.

    Overlapping secrets become one mask. ``n_chars``, if present, is the length
    of the new text. Texts without secrets, null ones included, are unchanged.
    The work for a text grows with its length and its secrets, not their product.
    """
    blob, parts, rest, masked = own_column("blob"), own_column("parts"), own_column("rest"), own_column("masked")
    kept = staged(_kept_parts(_findings(docs, ledger)), "kept-parts").toDF(blob, parts, rest)
    rows = docs.withColumn(blob, content_key("text")).join(kept, blob, "left")
    last = F.struct(F.col(rest).alias("start"), F.length("text").cast("long").alias("end"))
    source = F.struct(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0)).alias("blocks"),
                      F.concat(F.col(parts), F.array(last)).alias("parts"))
    pieces = using(source, lambda s: F.transform(s["parts"], lambda p: _cut(s["blocks"], p["start"], p["end"])))
    rows = rows.withColumn(masked, F.when(F.col(parts).isNotNull(), F.array_join(pieces, mask)))
    changed = {"text": F.coalesce(masked, "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length(masked).cast(docs.schema["n_chars"].dataType), "n_chars")
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the spans and the spans as text.

    The scan starts a ledger of its own; scheduled jobs pass a lasting one to :func:`find_secrets`.
    """
    found = find_secrets(read_table(spark, base_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{KINDS[rank]}")

    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
