"""Table readers for the labelling domain.

Packed feature tables carry ``id, features_str, dt, model``: one table serves
every label model, and a job reads one ``(dt, model)`` slice of it. Filters on
``dt`` and ``model`` are plain Column predicates, so Spark prunes partitions of
a partitioned table and skips Parquet row groups of an unpartitioned one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def scan_partition(packs: DataFrame, dt: str, model: str) -> DataFrame:
    """``id, features_str`` of one day and model, compared exactly."""
    return packs.where((F.col("dt") == F.lit(dt)) & (F.col("model") == F.lit(model))).select("id", "features_str")


def packs_of_model(packs: DataFrame, model: str) -> DataFrame:
    return packs.where(F.col("model") == F.lit(model))


def read_packs_csv(spark: SparkSession, path: str, columns: Sequence[str] = ("id", "features_str")) -> DataFrame:
    """Read a CSV export with a header, double quotes and doubled inner quotes.

    Every column is text; an empty unquoted field reads as null while a quoted
    empty field stays an empty string. Multi-line values are allowed, which
    makes each file one split: repartition afterwards for wide inputs.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def wide_source(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """An already wide table as labelling input: the key becomes text ``id``."""
    return df.select(F.col(key).cast("string").alias("id"), *[F.col(f) for f in fields])


@contextmanager
def stage_input(df: DataFrame, partitions: int | None = None, keep: bool = False) -> Iterator[DataFrame]:
    """Spread input over ``partitions`` (for unsplittable sources such as multi-line
    CSV); by default its own splits stay.

    With ``keep``, the rows are held on the executors for reuse until the block
    ends; rows of a lost executor are read again.
    """
    staged = df.repartition(partitions) if partitions else df
    if not keep:
        yield staged
        return
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield staged
    finally:
        staged.unpersist()
