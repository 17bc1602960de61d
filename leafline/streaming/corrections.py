"""Keep one current label per user and day from a stream of deliveries that correct each other.

A later delivery of a user and day replaces the earlier one, and withdraws its
label where the tree gives none. The stream keeps the latest delivery of each
user and day as its state. Within a batch, deliveries are reduced before the
shuffle, so a placeholder id with very many rows costs one row per task.
Corrections of a day end two weeks later: rows that land afterwards are
quarantined, and the watermark lets go of the day's state.

Every batch writes the users whose latest delivery changed to a folder of its
own, replacing it when the batch runs again. :func:`current_labels` reads the
newest state of each user and day from these changes, in whatever order they
were written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.operators.rows import keep_rows
from leafline.operators.timelines import DAY_SECONDS, day_number
from leafline.plans.labeling import ModelStore, label_packs
from leafline.plans.spec import Spec
from leafline.streaming.arrivals import read_arrivals

CORRECTION_DAYS = 14
CHANGES = ("id string, dt string, latest struct<age:bigint,features_str:string,emit:boolean,featureValue:string,"
           "confidenceScore:double,source:string,ingest_ts:timestamp>, batch int")
BAD_ROWS = "id string, dt string, features_str string, ingest_ts timestamp, reason string"


def labelled_deliveries(rows: DataFrame, spec: Spec, store: ModelStore | None, days: int = CORRECTION_DAYS) -> DataFrame:
    """Label packed rows of the spec's model; ``reason`` also names bad dates and rows past correction."""
    labelled = label_packs(rows.where(F.col("model") == spec.source_model), spec, store, keep=("id", "dt", "ingest_ts"))
    day = day_number(F.col("dt"))
    landed = F.floor(F.unix_micros("ingest_ts") / F.lit(DAY_SECONDS * 1_000_000))
    late = F.when(day.isNull(), "bad_date").when(F.coalesce(landed >= day + days, F.lit(True)), "too_late")
    # A row dated after its landing must not end the corrections of other days early.
    closes = F.timestamp_seconds((F.least(day, landed) + days) * DAY_SECONDS)
    return labelled.withColumn("reason", F.coalesce("reason", late)).withColumn("closes", closes)


def latest_delivery() -> Column:
    """Of a group of deliveries the last to land; ties go to the smallest packed text."""
    return F.min(F.struct((-F.unix_micros("ingest_ts")).alias("age"), "features_str", F.col("_emit").alias("emit"),
                          "featureValue", "confidenceScore", "source", "ingest_ts"))


def start_corrections(
    spark: SparkSession,
    landing_dir: str,
    spec: Spec,
    store: ModelStore | None,
    changes_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 1,
    days: int = CORRECTION_DAYS,
) -> list[StreamingQuery]:
    """Start the two queries of the stream: label changes and quarantined rows.

    They read the same arrivals, each with its own progress under
    ``checkpoint_dir``; the second one checks rows but scores none. With
    ``available_now`` they process every file present and stop.
    """
    rows = labelled_deliveries(read_arrivals(spark, landing_dir, files_per_batch), spec, store, days)
    good = keep_rows(rows, F.col("reason").isNull(), [
        "id", "dt", "closes", "ingest_ts", "features_str", "_emit", "featureValue", "confidenceScore", "source"])
    latest = good.withWatermark("closes", f"{days} days").groupBy("id", "dt", "closes").agg(latest_delivery().alias("latest"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", "dt", "latest").write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}")

    def start(writer, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    bad = keep_rows(rows, F.col("reason").isNotNull(), ["id", "dt", "features_str", "ingest_ts", "reason"])
    return [
        start(latest.writeStream.outputMode("update").foreachBatch(write_changes), "labels"),
        start(bad.writeStream.format("parquet").option("path", quarantine_dir).outputMode("append"), "quarantine"),
    ]


def current_labels(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The current record of each user and day, with the time its delivery landed; withdrawn labels are left out."""
    changes = spark.read.schema(CHANGES).parquet(changes_dir)
    latest = changes.groupBy("id", "dt").agg(F.min("latest").alias("latest")).where("latest.emit")
    return latest.select("id", "dt", "latest.featureValue", "latest.confidenceScore", "latest.source", "latest.ingest_ts")
