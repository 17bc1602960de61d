"""Labelling jobs: read one day of packs, label by a spec, replace one partition.

A job reads only partition ``(dt, model)`` of the packed table, unpacks it by the
spec schema, routes, scores and quarantines in one projection, and then writes
twice from that projection: bad rows to the quarantine table and records to the
label table, each with ``INSERT OVERWRITE`` of that one partition. Rerunning a
job for the same day gives the same partition. The projection is written to a
staging folder between the two writes, so the packed input is read once.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline import LABEL_COLUMNS
from leafline.operators.packs import is_late
from leafline.operators.rows import keep_rows
from leafline.plans.catalog import MAX_SPECS, catalog_kinds, collect_bounded, current_specs, load_spec
from leafline.plans.labeling import (
    ModelStore,
    custom_leaf_records,
    label_packs,
    label_rows,
    records_of,
    union_all,
)
from leafline.functions.packing import unpack
from leafline.plans.spec import CustomLeaf, Spec, SpecError, leaves, parse_spec
from leafline.sources.label_store import overwrite_partition
from leafline.sources.tables import read_packs_csv, read_table, scan_partition, stage_input, wide_source
from leafline.workspace import fresh_dir, remove_own_folder


log = logging.getLogger(__name__)


def today() -> str:
    return _dt.date.today().strftime("%Y%m%d")


def label_day(packs: DataFrame, spec: Spec, store: ModelStore | None, dt: str) -> DataFrame:
    """The labelled projection of one day's packs of the spec's model.

    Columns: ``id``, ``features_str``, the record columns, ``_leaf``, ``reason``
    and ``_emit``; see :func:`leafline.plans.labeling.label_packs`.
    """
    return label_packs(scan_partition(packs, dt, spec.source_model), spec, store)


def day_records(
    packs: DataFrame, spec: Spec, store: ModelStore | None, dt: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Label records of one day, custom leaves included, without writing."""
    if labelled is None:
        labelled = label_day(packs, spec, store, dt)
    parts = [records_of(labelled)]
    if any(isinstance(lf, CustomLeaf) for lf in leaves(spec.rules)):
        rows = unpack(scan_partition(packs, dt, spec.source_model), spec.fields)
        parts += custom_leaf_records(rows, spec)
    return union_all(parts)


def quarantined(labelled: DataFrame) -> DataFrame:
    """Quarantined rows of a labelled projection: id, packed text and reason."""
    return keep_rows(labelled, F.col("reason").isNotNull(), ["id", "features_str", "reason"])


def run_label_job(
    spark: SparkSession,
    spec: Spec,
    packs: DataFrame,
    store: ModelStore | None,
    label_table: str,
    dt: str | None = None,
    quarantine_table: str | None = None,
) -> None:
    """Label one day of the spec's model and replace its label partition.

    ``dt`` defaults to today as ``yyyyMMdd``. With ``quarantine_table``, bad
    rows replace that table's ``(dt, model)`` partition too: the day is then
    labelled in one scan into a staging folder under ``spark.checkpoint.dir``
    holding only records and bad rows, and both partitions are filled from it.
    The staging copy also cuts the lineage, so a lost executor never sends the
    second write back to the packed input.
    """
    dt = dt or today()
    labelled = label_day(packs, spec, store, dt)
    if quarantine_table is None:
        overwrite_partition(spark, day_records(packs, spec, store, dt, labelled), label_table, dt, spec.model)
        return
    stage = fresh_dir(spark, f"label-stage-{spec.model}-{dt}")
    kept = keep_rows(
        labelled.withColumn("features_str", F.when(F.col("reason").isNotNull(), F.col("features_str"))),
        F.col("_emit") | F.col("reason").isNotNull(),
        ["id", *LABEL_COLUMNS[1:], "features_str", "reason", "_emit"],
    )
    kept.write.parquet(stage)
    try:
        staged = spark.read.parquet(stage)
        overwrite_partition(spark, quarantined(staged), quarantine_table, dt, spec.model)
        overwrite_partition(spark, day_records(packs, spec, store, dt, staged), label_table, dt, spec.model)
    finally:
        remove_own_folder(spark, stage)


def run_spec(
    spark: SparkSession,
    spec: Spec,
    store: ModelStore | None,
    dt: str | None = None,
    quarantine_table: str | None = None,
    partitions: int | None = None,
    tables: Mapping[str, str] | None = None,
) -> None:
    """Run a spec from its own text: it names the source and sink tables and their models.

    The names are looked up in the catalog, or first in ``tables``, which maps
    them to catalog names. ``partitions`` spreads the day's rows before
    labelling, for sources that Spark cannot split.
    """
    dt = dt or today()
    source, sink = ((tables or {}).get(name, name) for name in (spec.source[0], spec.sink[0]))
    with stage_input(spark.table(source).where(F.col("dt") == dt), partitions) as packs:
        run_label_job(spark, spec, packs, store, sink, dt, quarantine_table)


def trial_run(
    spark: SparkSession,
    candidates: DataFrame,
    store: ModelStore,
    dt: str | None = None,
    quarantine_table: str | None = None,
    tables: Mapping[str, str] | None = None,
) -> dict[str, list[str]]:
    """Run every candidate spec for one day from its own text (see :func:`run_spec`).

    Each writes only the partition it names. Invalid specs write nothing and
    don't stop the others; their problems are returned by spec name. Specs that
    fail while running are raised together at the end.
    """
    dt = dt or today()
    rows = collect_bounded(candidates.select("spec_name", "spec").distinct(), MAX_SPECS, "candidate specs")
    invalid: dict[str, list[str]] = {}
    failed: dict[str, Exception] = {}
    for name, text in sorted(rows, key=lambda r: str(r.spec_name)):
        try:
            spec = parse_spec(name, text, catalog_kinds(store.catalog))
        except SpecError as error:
            log.warning("candidate %s cannot run: %s", name, "; ".join(error.problems))
            invalid[name] = error.problems
            continue
        try:
            run_spec(spark, spec, store, dt, quarantine_table, tables=tables)
        except Exception as error:
            log.exception("trial of %s on %s failed", name, dt)
            failed[name] = error
    if failed:
        raise DailyRunError(dt, failed)
    return invalid


def label_csv_export(
    spark: SparkSession,
    path: str,
    spec: Spec,
    store: ModelStore | None,
    label_table: str,
    dt: str,
    quarantine_table: str | None = None,
    partitions: int | None = None,
    keep: bool = False,
) -> None:
    """Label a day's CSV export (``id, features_str``, see ``read_packs_csv``) and replace its label partition.

    Values may span lines, so Spark reads each file in one task; ``partitions``
    spreads the rows before they are labelled. With ``keep`` the spread rows are
    held until the write is done, so that custom leaves don't parse the file again.
    """
    rows = read_packs_csv(spark, path).select("id", "features_str", F.lit(dt).alias("dt"), F.lit(spec.source_model).alias("model"))
    with stage_input(rows, partitions, keep) as packs:
        run_label_job(spark, spec, packs, store, label_table, dt, quarantine_table)


class DailyRunError(RuntimeError):
    """Some jobs of a day failed; ``failed`` maps the names of their models or specs to the errors."""

    def __init__(self, dt: str, failed: dict[str, Exception]):
        super().__init__(f"labelling {dt} failed for {', '.join(sorted(failed))}: " + "; ".join(str(e)[:300] for e in failed.values()))
        self.failed = failed


def spec_differences(packs: DataFrame, old: Spec, new: Spec, store: ModelStore | None, dt: str) -> DataFrame:
    """Rows of one day whose label, source or confidence differs between two specs of one model.

    Each row is labelled by both specs in the same scan, so repeated rows stay
    apart. ``change`` is ``gained``, ``lost`` or ``changed``; the values of a
    spec that gives no record are null. Nothing is written.
    """
    names = {"value": "featureValue", "confidence": "confidenceScore", "source": "source"}

    def outcome(side: str):
        record = F.struct(*[F.col(c).alias(k) for k, c in names.items()])
        return F.when(F.col("_emit"), record).alias(side)

    first = label_packs(scan_partition(packs, dt, old.source_model), old, store).select("id", "features_str", outcome("old"))
    both = label_packs(first, new, store, keep=("id", "old")).select("id", "old", outcome("new"))
    change = F.when(F.col("old").isNull(), "gained").when(F.col("new").isNull(), "lost").otherwise("changed")
    values = [F.col(side)[k].alias(f"{side}_{k}") for side in ("old", "new") for k in names]
    rows = both.select("id", change.alias("change"), *values, F.col("old").eqNullSafe(F.col("new")).alias("_same"))
    return keep_rows(rows, ~F.col("_same"), [c for c in rows.columns if c != "_same"])


def spec_diff_impact(
    spark: SparkSession, base_dir: str, live: str = "age_group_v3", candidate: str = "age_group_v4", dt: str = "20260306"
) -> DataFrame:
    """What a candidate spec would change on one day, before it goes live."""
    store = ModelStore(spark, read_table(spark, base_dir, "model_catalog"), read_table(spark, base_dir, "ensemble_nodes"))
    old = load_spec(read_table(spark, base_dir, "rule_specs"), live, store.catalog)
    new = load_spec(read_table(spark, base_dir, "candidate_specs"), candidate, store.catalog)
    return spec_differences(read_table(spark, base_dir, "feature_packs"), old, new, store, dt)


def daily_label_run(
    spark: SparkSession,
    packs: DataFrame,
    specs: DataFrame,
    catalog: DataFrame,
    nodes: DataFrame,
    label_table: str,
    dt: str | None = None,
    quarantine_table: str | None = None,
    models: list[str] | None = None,
) -> dict[str, list[str]]:
    """Run every model's current valid spec for one day.

    Each model's spec is its latest valid one by ``updated_at``. A model whose
    job fails does not keep the others from writing their partitions; the run
    then raises :class:`DailyRunError` naming the failed ones. Returns the
    problems of every invalid spec by model, whether or not another one ran.
    """
    dt = dt or today()
    store = ModelStore(spark, catalog, nodes)
    chosen, skipped = current_specs(specs, store.catalog)
    for model, problems in sorted(skipped.items()):
        log.warning("invalid specs of model %s on %s: %s", model, dt, "; ".join(problems))
    failed: dict[str, Exception] = {}
    for model, spec in sorted(chosen.items()):
        if models is not None and model not in models:
            continue
        log.info("labelling %s for %s with spec %s", model, dt, spec.name)
        try:
            run_label_job(spark, spec, packs, store, label_table, dt, quarantine_table)
        except Exception as error:
            log.exception("labelling %s for %s failed", model, dt)
            failed[model] = error
    if failed:
        raise DailyRunError(dt, failed)
    return skipped


def day_range(first: str, last: str) -> list[str]:
    """Every ``yyyyMMdd`` day from ``first`` to ``last``, both included."""
    start = _dt.datetime.strptime(first, "%Y%m%d").date()
    end = _dt.datetime.strptime(last, "%Y%m%d").date()
    return [(start + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range((end - start).days + 1)]


def completed_days(spark: SparkSession, progress_path: str, spec_name: str) -> set[str]:
    """Days a backfill recorded as finished (in its progress table)."""
    try:
        done = spark.read.parquet(progress_path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return set()
        raise
    rows = done.where(F.col("spec_name") == spec_name).select("dt").distinct().collect()
    return {r.dt for r in rows}


def backfill(
    spark: SparkSession,
    spec: Spec,
    packs: DataFrame,
    store: ModelStore | None,
    label_table: str,
    first_day: str,
    last_day: str,
    progress_path: str,
    quarantine_table: str | None = None,
    on_day_done: Callable[[str], None] | None = None,
) -> list[str]:
    """Label every day from ``first_day`` to ``last_day``, resumable.

    After a day's partition is written, a row ``(spec_name, dt)`` is appended
    to the Parquet progress table at ``progress_path``. A restarted backfill
    skips recorded days; a day stopped half-way has no record and is labelled
    again, and its partition overwrite replaces whatever was written. Returns
    the days labelled by this call.
    """
    done = completed_days(spark, progress_path, spec.name)
    ran = []
    for day in day_range(first_day, last_day):
        if day in done:
            continue
        run_label_job(spark, spec, packs, store, label_table, day, quarantine_table)
        spark.createDataFrame([(spec.name, day, spec.model)], "spec_name string, dt string, model string").write.mode(
            "append"
        ).parquet(progress_path)
        ran.append(day)
        if on_day_done is not None:
            on_day_done(day)
    return ran


def relabel_days(
    spark: SparkSession,
    spec: Spec,
    packs: DataFrame,
    store: ModelStore | None,
    label_table: str,
    days: list[str],
    quarantine_table: str | None = None,
) -> None:
    """Label several days of the spec's model in one pass and replace each day's partition.

    The days are read, labelled and scored together into a staging folder
    partitioned by day (records and bad rows only); each partition is then
    replaced from its small staged slice with a static-partition overwrite,
    so partitions that were not asked for can never be touched. Specs with custom leaves are run day
    by day, since a custom leaf reads its own rows.
    """
    days = sorted(set(days))
    if not days:
        return
    if any(isinstance(lf, CustomLeaf) for lf in leaves(spec.rules)):
        for day in days:
            run_label_job(spark, spec, packs, store, label_table, day, quarantine_table)
        return
    rows = packs.where((F.col("model") == F.lit(spec.source_model)) & F.col("dt").isin(days)).select(
        "id", "features_str", "dt", "model"
    )
    labelled = label_packs(rows, spec, store, keep=("id", "dt"))
    stage = fresh_dir(spark, f"relabel-stage-{spec.model}")
    kept = keep_rows(
        labelled.withColumn("features_str", F.when(F.col("reason").isNotNull(), F.col("features_str"))),
        F.col("_emit") | F.col("reason").isNotNull(),
        ["id", *LABEL_COLUMNS[1:], "features_str", "reason", "_emit", "dt"],
    )
    kept.write.partitionBy("dt").parquet(stage)
    try:
        staged = spark.read.schema(
            "id string, featureValue string, confidenceScore double, source string, features_str string, "
            "reason string, _emit boolean, dt string"
        ).parquet(stage)
        for day in days:
            part = staged.where(F.col("dt") == day)
            if quarantine_table is not None:
                overwrite_partition(spark, quarantined(part), quarantine_table, day, spec.model)
            overwrite_partition(spark, records_of(part), label_table, day, spec.model)
    finally:
        remove_own_folder(spark, stage)


def late_partitions(packs: DataFrame) -> DataFrame:
    """(dt, model) partitions that received rows at or after 00:00 UTC two days after their day."""
    return packs.where(is_late()).select("dt", "model").distinct()


def relabel_late_partitions(
    spark: SparkSession,
    packs: DataFrame,
    specs: DataFrame,
    catalog: DataFrame,
    nodes: DataFrame,
    label_table: str,
    quarantine_table: str | None = None,
) -> list[tuple[str, str]]:
    """Relabel exactly the partitions with late rows, each by its model's current spec.

    The partition list (one row per day and model with late rows) is small and
    is collected; the late days of each model are then labelled in one pass
    (see :func:`relabel_days`). Returns the partitions relabelled.
    """
    store = ModelStore(spark, catalog, nodes)
    chosen, _ = current_specs(specs, store.catalog)
    todo = sorted((r.dt, r.model) for r in late_partitions(packs).collect())
    done = []
    for model in sorted({m for _, m in todo}):
        if model not in chosen:
            log.warning("model %s has late rows but no valid spec", model)
            continue
        days = [d for d, m in todo if m == model]
        relabel_days(spark, chosen[model], packs, store, label_table, days, quarantine_table)
        done += [(d, model) for d in days]
    return done


def clear_partition(spark: SparkSession, label_table: str, dt: str, model: str) -> None:
    """Empty one label partition; all other partitions survive."""
    empty = spark.createDataFrame([], "id string, featureValue string, confidenceScore double, source string")
    overwrite_partition(spark, empty, label_table, dt, model)


def preview_labels(records: DataFrame, n: int = 1000) -> DataFrame:
    """At most ``n`` label records, in no set order, without writing anything."""
    return records.select(*LABEL_COLUMNS).limit(n)


def label_wide_rows(rows: DataFrame, spec: Spec, store: ModelStore | None) -> DataFrame:
    """Label an already wide source (id plus the spec's fields) without unpacking.

    Rows reaching a model leaf with unreadable input are left out; custom
    leaves add their own records.
    """
    labelled = label_rows(rows, spec, store)
    parts = [records_of(labelled)] + custom_leaf_records(rows, spec)
    return union_all(parts)


def wide_source_labels(spark: SparkSession, base_dir: str, spec_name: str = "age_group_v3") -> DataFrame:
    """Label users straight from the wide age source table with the age spec's tree.

    The table is a custom source: its key becomes text ``id`` and its columns
    are used as they are, with no unpacking. Nothing is written.
    """
    store = ModelStore(spark, read_table(spark, base_dir, "model_catalog"), read_table(spark, base_dir, "ensemble_nodes"))
    spec = load_spec(read_table(spark, base_dir, "rule_specs"), spec_name, store.catalog)
    rows = wide_source(read_table(spark, base_dir, "age_sources"), "userid", spec.fields)
    return label_wide_rows(rows, spec, store)
