"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.workspace import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage (a lost executor never sends later stages back to the
    text) and gives the optimizer a measured size to choose joins by.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def own_column(name: str) -> str:
    """A column name that no input column can clash with."""
    return f"{name}_{uuid.uuid4().hex[:8]}"


def content_key(text: Column | str) -> Column:
    """SHA-256 of a text (null counts as empty), as 32 bytes."""
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), 256))


def using(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a loop over elements."""
    return F.get(F.transform(F.array(value), use), 0)
