"""The label table: label records partitioned by ``(dt, model)``.

A job replaces exactly one partition with ``INSERT OVERWRITE ... PARTITION``
and a static partition spec: an empty result empties that partition, and every
other partition survives. (``DataFrameWriter.insertInto(overwrite=True)`` does
neither reliably: in static mode it erases all partitions, in dynamic mode an
empty result leaves the old rows.)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LABEL_TABLE_COLUMNS = "id STRING, featureValue STRING, confidenceScore DOUBLE, source STRING, dt STRING, model STRING"
QUARANTINE_TABLE_COLUMNS = "id STRING, features_str STRING, reason STRING, dt STRING, model STRING"


def create_partitioned_table(spark: SparkSession, name: str, columns: str, location: str) -> None:
    """Register a Parquet table partitioned by (dt, model) over ``location``,
    picking up partitions already stored there."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) ({columns}) USING parquet PARTITIONED BY (dt, model) "
        f"LOCATION '{location}'",
        args={"t": name},
    )
    try:
        spark.sql("ALTER TABLE IDENTIFIER(:t) RECOVER PARTITIONS", args={"t": name})
    except Exception as e:
        # A new, still empty location has no partitions to pick up.
        if "FileNotFoundException" not in str(e) and "does not exist" not in str(e):
            raise


def create_label_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the label table (records partitioned by dt and model) over ``location``."""
    create_partitioned_table(spark, name, LABEL_TABLE_COLUMNS, location)


def create_quarantine_table(spark: SparkSession, name: str, location: str) -> None:
    """Register the quarantine table (bad packed rows and reasons by dt and model) over ``location``."""
    create_partitioned_table(spark, name, QUARANTINE_TABLE_COLUMNS, location)


def overwrite_partition(spark: SparkSession, rows: DataFrame, table: str, dt: str, model: str) -> None:
    """Replace partition ``(dt, model)`` of ``table`` with ``rows``.

    ``rows`` holds the table's non-partition columns by name, in any order.
    """
    columns = [f.name for f in spark.table(table).schema.fields if f.name not in ("dt", "model")]
    view = f"leafline_rows_{uuid.uuid4().hex}"
    rows.select(*columns).createOrReplaceTempView(view)
    try:
        spark.sql(
            "INSERT OVERWRITE TABLE IDENTIFIER(:t) PARTITION (dt = :dt, model = :model) "
            f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM IDENTIFIER(:v)",
            args={"t": table, "dt": dt, "model": model, "v": view},
        )
    finally:
        spark.catalog.dropTempView(view)


def read_partition(spark: SparkSession, table: str, dt: str, model: str) -> DataFrame:
    """One (dt, model) partition of a partitioned table (pruned by Spark)."""
    t = spark.table(table)
    return t.where((t["dt"] == dt) & (t["model"] == model))
