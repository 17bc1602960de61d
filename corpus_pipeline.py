"""Turn a table of documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafline.llm import contamination, packing, quality, secret_ledger, simhash
from leafline.llm.frames import own_column, staged
from leafline.operators.rows import keep_rows
from leafline.sources.tables import read_table
from leafline.workspace import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    verdict = own_column("quality")
    judged = quality.judged(docs, quality.trusted_ids(spark, base_dir), verdict, quality.toxic_ids(spark, base_dir))
    return keep_rows(judged, f"{verdict}.kept", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    return contamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_ledger.redact_secrets(docs, fresh_dir(spark, "secret-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the tokenized documents in training sequences."""
    return packing.packed_documents(docs)


#: Each stage takes (spark, docs, base_dir); all but the last return the columns of ``docs``.
STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written and read back as the next one's input."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
