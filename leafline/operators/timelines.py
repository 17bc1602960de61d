"""Join packed rows with the label that was known when they landed.

Training data must not look ahead: a row may only see labels of days that were
over by the time it arrived. Each user's labels become one short timeline, a
day's best record per entry, and a row reads its last known entry there. The
timelines are written before the join, so Spark can split the rows of a
user (or of the placeholder id) that holds a large share of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.sources.tables import read_table
from leafline.workspace import fresh_dir

DAY_SECONDS = 86_400


def day_number(dt: Column) -> Column:
    """Days since 1970 of a ``yyyyMMdd`` date; null for any other text."""
    iso = F.regexp_replace(dt, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
    return F.when(dt.rlike(r"\A[0-9]{8}\z"), F.unix_date(iso.try_cast("date")))


def label_timelines(records: DataFrame) -> DataFrame:
    """``id, model, days``: each day's best record, ascending, with the second from which it is known.

    The highest confidence wins, NaN counting as lowest; ties go to the smallest
    value. Records without a value or a proper date are ignored.
    """
    known = (day_number(F.col("dt")) + 1).cast("long") * DAY_SECONDS
    rows = records.where(F.col("featureValue").isNotNull()).withColumn("known", known).where(F.col("known").isNotNull())
    best = F.min_by(F.struct("featureValue", "confidenceScore"), F.struct(F.isnan("confidenceScore"), -F.col("confidenceScore"), F.col("featureValue")))
    days = rows.groupBy("id", "model", "dt", "known").agg(best.alias("best"))
    return days.groupBy("id", "model").agg(F.sort_array(F.collect_list(F.struct("known", "dt", "best"))).alias("days"))


def with_known_label(packs: DataFrame, records: DataFrame) -> DataFrame:
    """``packs`` with ``label, label_confidence, label_dt`` as known at ``ingest_ts``; null where none was."""
    spark = packs.sparkSession
    timelines, path = label_timelines(records), fresh_dir(spark, "label-timelines")
    timelines.write.parquet(path)
    joined = packs.join(spark.read.schema(timelines.schema).parquet(path), ["id", "model"], "left")
    landed = F.unix_micros("ingest_ts") / F.lit(1_000_000)
    # Days ascend, so the entries known by then come first.
    n_known = F.size(F.filter("days", lambda d: d["known"] <= landed))
    last = F.when(n_known > 0, F.get("days", n_known - 1))
    found = joined.withColumn("_last", last)
    return found.select(*packs.columns, F.col("_last.best.featureValue").alias("label"),
                        F.col("_last.best.confidenceScore").alias("label_confidence"), F.col("_last.dt").alias("label_dt"))


def label_at_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every packed row with the label known when it landed."""
    packs = read_table(spark, base_dir, "feature_packs").select("id", "features_str", "dt", "model", "ingest_ts")
    return with_known_label(packs, read_table(spark, base_dir, "label_store"))


# Reference SQL (DuckDB, tables as views).
LABEL_AT_DELIVERY_SQL = """
WITH r AS (SELECT id, model, dt, featureValue AS v, confidenceScore AS c, CAST(try_strptime(dt, '%Y%m%d') AS TIMESTAMP) + INTERVAL 1 DAY AS known
           FROM label_store WHERE featureValue IS NOT NULL AND length(dt) = 8),
b AS (SELECT * FROM r WHERE known IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id, model, dt ORDER BY CAST(c AS VARCHAR) = 'nan', c DESC, v) = 1)
SELECT p.id, p.features_str, p.dt, p.model, p.ingest_ts, b.v AS label, b.c AS label_confidence, b.dt AS label_dt
FROM feature_packs p ASOF LEFT JOIN b ON p.id = b.id AND p.model = b.model AND CAST(p.ingest_ts AS TIMESTAMP) >= b.known
"""
