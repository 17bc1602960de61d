"""Bring label partitions up to date by scoring only rows that were not scored before.

A ledger remembers the outcome of every distinct packed row (by a digest of its
id and features) under the spec that scored it. A run looks rows up there, scores
the ones it lacks and appends them, in one pass over the packed table. Partitions
whose rows have changed since they were last written are then replaced from the
outcomes of that pass, so the result equals a full run while models see each row
once. Another spec text makes all rows new.

The ledger is a folder on shared storage with two tables: ``rows`` (outcomes) and
``partitions`` (how many rows a partition was last written from). A run that stops
half-way leaves outcomes behind that the next run uses, and partitions that it
writes again.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline import LABEL_COLUMNS
from leafline.plans.catalog import current_specs
from leafline.plans.jobs import quarantined
from leafline.plans.labeling import ModelStore, label_packs, records_of
from leafline.plans.spec import Spec
from leafline.sources.label_store import overwrite_partition
from leafline.sources.tables import packs_of_model
from leafline.workspace import fresh_dir, remove_own_folder

log = logging.getLogger(__name__)

OUTCOME = "featureValue string, confidenceScore double, source string, reason string, _emit boolean"
ROWS = f"row_key binary, spec string, run string, {OUTCOME}, model string, dt string"
PARTITIONS = "model string, dt string, spec string, n long, written long"


def row_key() -> Column:
    """SHA-256 of a packed row's id and features; missing features differ from empty ones."""
    # Never null, as Spark can tell from the default: joins then need no filter, which would compute the digest again.
    return F.coalesce(F.unhex(F.sha2(F.to_json(F.struct("id", "features_str")), 256)), F.lit(b""))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def _label_rows(rows: DataFrame, spec: Spec, digest: str, store: ModelStore, ledger: str, run: str, stage: str) -> DataFrame:
    """Outcomes of all rows, by day: known ones from the ledger, the others scored once each and appended to it.

    Both kinds come from one pass over the packed rows. ``n`` tells how often an outcome occurs; its sum over a
    day is the day's number of rows, as rows that yield nothing are kept too. Only new rows have a ``row_key``.
    """
    spark = rows.sparkSession
    known = _read(spark, f"{ledger}/rows", ROWS).where((F.col("model") == spec.model) & (F.col("spec") == digest)).drop("model", "spec")
    # An inner join leaves out rows without a day; done here, both joins read the same shuffled rows.
    rows = rows.where(F.col("dt").isNotNull())
    # Joins sort by the digest first, as few rows have the same.
    fresh = rows.join(known.select("row_key", "dt"), ["row_key", "dt"], "left_anti").groupBy("row_key", "dt", "id", "features_str").agg(F.count("*").alias("n"))
    scored = label_packs(fresh, spec, store, keep=("id", "dt", "row_key", "n")).withColumn("run", F.lit(run))
    carried = rows.join(known.dropDuplicates(["row_key", "dt"]), ["row_key", "dt"])
    text = F.when(F.col("reason").isNotNull(), F.col("features_str")).alias("features_str")
    columns = ["id", text, "run", *LABEL_COLUMNS[1:], "reason", "_emit"]
    scored.select("row_key", "n", *columns, "dt").unionByName(
        carried.select(F.lit(None).cast("binary").alias("row_key"), F.lit(1).cast("long").alias("n"), *columns, "dt")).write.partitionBy("dt").parquet(stage)
    staged = spark.read.schema(f"row_key binary, n long, id string, features_str string, run string, {OUTCOME}, dt string").parquet(stage)
    staged.where(F.col("row_key").isNotNull()).select(
        "row_key", F.lit(digest).alias("spec"), "run", *LABEL_COLUMNS[1:], "reason", "_emit", F.lit(spec.model).alias("model"), "dt"
    ).write.mode("append").partitionBy("model", "dt").parquet(f"{ledger}/rows")
    return staged


def _changed_days(staged: DataFrame, spec: Spec, digest: str, ledger: str) -> dict[str, int]:
    """Days that hold new rows, or another number of rows than when they were last written, and that number."""
    written = _read(staged.sparkSession, f"{ledger}/partitions", PARTITIONS).where(F.col("model") == spec.model)
    last = written.groupBy("dt").agg(F.max_by(F.struct("spec", "n"), "written").alias("last"))
    days = staged.groupBy("dt").agg(F.sum("n").alias("n"), F.bool_or(F.col("row_key").isNotNull()).alias("new")).join(last, "dt", "left")
    same = (F.col("last.spec") == digest) & (F.col("last.n") == F.col("n")) & ~F.col("new")
    return {r.dt: r.n for r in days.where(~F.coalesce(same, F.lit(False))).select("dt", "n").collect()}  # a row for each day


def _write_days(staged: DataFrame, spec: Spec, digest: str, ledger: str, days: dict[str, int], label_table: str, quarantine_table: str | None) -> None:
    """Replace the partitions of ``days`` by the outcomes of their rows, repeats included."""
    spark = staged.sparkSession
    staged = staged.where(F.col("reason").isNotNull() | F.col("_emit")).withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("n").cast("int"))))

    def write(table: str, content: Callable[[DataFrame], DataFrame]) -> None:
        for day in sorted(days):
            overwrite_partition(spark, content(staged.where(F.col("dt") == day)), table, day, spec.model)

    # Writers of one table would share its temporary folder, so each table has one.
    with ThreadPoolExecutor(2) as pool:
        tasks = [pool.submit(write, label_table, lambda part: records_of(part, keep=("run",)))]
        if quarantine_table is not None:
            tasks.append(pool.submit(write, quarantine_table, quarantined))
        for task in tasks:
            task.result()
    done = [(spec.model, day, digest, n) for day, n in days.items()]
    spark.createDataFrame(done, "model string, dt string, spec string, n long").withColumn(
        "written", F.unix_micros(F.current_timestamp())).write.mode("append").parquet(f"{ledger}/partitions")


def label_increment(
    spark: SparkSession,
    packs: DataFrame,
    specs: DataFrame,
    catalog: DataFrame,
    nodes: DataFrame,
    label_table: str,
    ledger: str,
    quarantine_table: str | None = None,
) -> tuple[str, list[tuple[str, str]]]:
    """Label what is new in ``packs`` with every model's current spec.

    Partitions without changes are left alone. A label table with a ``run``
    column also gets the run that scored each row. Returns this run's name and the
    ``(dt, model)`` partitions it wrote.
    """
    run, done = uuid.uuid4().hex, []
    store = ModelStore(spark, catalog, nodes)
    chosen, skipped = current_specs(specs, store.catalog)
    for model, problems in sorted(skipped.items()):
        log.warning("invalid specs of model %s: %s", model, "; ".join(problems))
    for _, spec in sorted(chosen.items()):
        digest = hashlib.sha256(spec.text.encode()).hexdigest()
        rows = packs_of_model(packs, spec.source_model).select("id", "features_str", "dt", row_key().alias("row_key"))
        stage = fresh_dir(spark, f"increment-{spec.model}")
        try:
            staged = _label_rows(rows, spec, digest, store, ledger, run, stage)
            days = _changed_days(staged, spec, digest, ledger)
            if days:
                _write_days(staged, spec, digest, ledger, days, label_table, quarantine_table)
                done += [(day, spec.model) for day in sorted(days)]
        finally:
            remove_own_folder(spark, stage)
    return run, done
