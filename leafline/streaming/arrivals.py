"""Label packed rows continuously as they land.

Packed files arriving in a folder are read as a stream; every micro-batch is
unpacked, routed, scored and quarantined exactly as the daily job does (the
work is stateless per row), and records are appended to a Parquet label sink
with the row's ``dt``. Progress lives in the checkpoint folder: the file
source records which files each batch read, and each batch's output is
committed once (file sink) or rewritten whole on replay (per-batch folders),
so a restarted stream resumes without losing or repeating rows.
Late rows are labelled like any other; nothing waits for a watermark.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline import LABEL_COLUMNS
from leafline.operators.rows import keep_rows
from leafline.plans.labeling import ModelStore, label_packs
from leafline.plans.spec import Spec

PACKS_SCHEMA = "id string, features_str string, dt string, model string, ingest_ts timestamp"


def read_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Packed files in ``landing_dir`` as a stream, oldest files first.

    Files land in the folder itself or in ``key=value`` subfolders (for
    example one per landing day), which Spark reads as partitions.
    """
    return (
        spark.readStream.schema(PACKS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def labelled_arrivals(stream: DataFrame, spec: Spec, store: ModelStore | None) -> DataFrame:
    """The labelled projection of arriving rows of the spec's model."""
    rows = stream.where(F.col("model") == spec.source_model)
    return label_packs(rows, spec, store, keep=("id", "dt"))


def start_labelling(
    spark: SparkSession,
    landing_dir: str,
    spec: Spec,
    store: ModelStore | None,
    sink_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str | None = None,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> list[StreamingQuery]:
    """Start the label stream.

    Without ``quarantine_dir``, records go to a Parquet file sink, which
    commits each micro-batch exactly once. With it, one query labels each
    micro-batch once and writes records and bad rows to ``<dir>/batch=<id>``
    folders, overwriting its own folder when a batch is replayed after a
    failure, so both outputs stay exactly-once. With ``available_now`` the
    query processes every file present and stops; otherwise it keeps running.
    """
    labelled = labelled_arrivals(read_arrivals(spark, landing_dir, files_per_batch), spec, store)

    def start(writer) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/labels")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    if quarantine_dir is None:
        records = keep_rows(labelled, F.col("_emit"), [*LABEL_COLUMNS, "dt"])
        return [start(records.writeStream.format("parquet").option("path", sink_dir).outputMode("append"))]

    kept = keep_rows(
        labelled.withColumn("features_str", F.when(F.col("reason").isNotNull(), F.col("features_str"))),
        F.col("_emit") | F.col("reason").isNotNull(),
        [*LABEL_COLUMNS, "dt", "features_str", "reason", "_emit"],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch.where("_emit").select(*LABEL_COLUMNS, "dt").write.mode("overwrite").parquet(
                f"{sink_dir}/batch={batch_id}"
            )
            batch.where(F.col("reason").isNotNull()).select("id", "features_str", "reason", "dt").write.mode(
                "overwrite"
            ).parquet(f"{quarantine_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    return [start(kept.writeStream.foreachBatch(write_batch))]


def read_sink(spark: SparkSession, path: str) -> DataFrame:
    """Rows a label stream wrote to ``path``, without the batch folder column."""
    df = spark.read.parquet(path)
    return df.drop("batch") if "batch" in df.columns else df


def run_until_idle(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
