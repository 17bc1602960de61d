"""Spread known labels to other users over the apps they share.

Users and apps form a graph. Each has a share per label: a user with a known
label keeps it, an app has the mean of its users, any other user the mean of
their apps. These conditions are one linear system, which is symmetric once the
users without a label are eliminated, so conjugate gradients solve it in a few
dozen passes, long chains of rare apps included. Users with the same apps have
the same shares and enter as one weighted row, whose apps stay on one executor
from pass to pass. Only a few sums per label reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators.trees import AGE_SPEC, without_model_leaves
from leafline.plans.catalog import load_spec
from leafline.plans.labeling import label_rows
from leafline.sources.tables import read_table
from leafline.workspace import fresh_dir, remove_own_folder

AGE_GROUPS = tuple(str(k) for k in range(9))
#: Largest change that another averaging step may make to any share at the end.
TOLERANCE = 1e-13
MAX_PASSES = 1000


def app_set(text: Column | str, delimiter: str = r"\|") -> Column:
    """The distinct apps of a delimited list, sorted; null and empty lists give none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.array_sort(F.array_distinct(F.array_remove(F.split(text, delimiter, -1), "")))


def _set_key(apps: str) -> Column:
    return F.unhex(F.sha2(F.to_json(apps), 256))


def _written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def app_shares(sets: DataFrame, n_labels: int) -> DataFrame:
    """``app, x0, x1, ...``: the share of each label among an app's users.

    ``sets`` has one row per distinct set of apps: ``key, apps, unknown`` (users
    without a label) and ``b0, b1, ...`` (users with each label). Apps that no
    chain of shared apps links to a label have zeros.
    """
    classes = range(n_labels)
    users = F.col("unknown") + sum((F.col(f"b{c}") for c in classes), F.lit(0))
    held = sets.select(F.explode("apps").alias("app"), users.alias("users"), *[f"b{c}" for c in classes])
    start = held.groupBy("app").agg(F.sum("users").cast("double").alias("users"), *[F.sum(f"b{c}").cast("double").alias(f"r{c}") for c in classes])
    # x: solution, r: residual, p: direction.
    start = start.select("app", "users", *[F.lit(0.0).alias(f"x{c}") for c in classes], *[f"r{c}" for c in classes],
                         *[(F.col(f"r{c}") / F.col("users")).alias(f"p{c}") for c in classes])
    open_sets = sets.where((F.col("unknown") > 0) & (F.size("apps") > 0))
    links = open_sets.select("key", "unknown", F.explode("apps").alias("app")).repartition("key").persist(StorageLevel.MEMORY_AND_DISK)
    state, path = _written(start, "app-shares")

    def sums(frame: DataFrame) -> tuple[list[float], float]:
        """Squared length of the residuals by label, and the largest step that is left."""
        steps = F.greatest(F.lit(0.0), *[F.abs(F.col(f"r{c}")) / F.col("users") for c in classes])
        row = frame.agg(*[F.sum(F.col(f"r{c}") * F.col(f"r{c}") / F.col("users")) for c in classes], F.max(steps)).first()
        return [v or 0.0 for v in row[:-1]], row[-1] or 0.0

    try:
        length, step = sums(state)
        for _ in range(MAX_PASSES):
            if step <= TOLERANCE:
                return state.select("app", *[f"x{c}" for c in classes])
            means = links.join(state.select("app", *[f"p{c}" for c in classes]), "app").groupBy("key").agg(*[F.avg(f"p{c}").alias(f"m{c}") for c in classes])
            back = links.join(means, "key").groupBy("app").agg(*[F.sum(F.col("unknown") * F.col(f"m{c}")).alias(f"m{c}") for c in classes])
            applied = [(F.col("users") * F.col(f"p{c}") - F.coalesce(f"m{c}", F.lit(0.0))).alias(f"q{c}") for c in classes]
            moved, moved_path = _written(state.join(back, "app", "left").select(*state.columns, *applied), "app-steps")
            energy = moved.agg(*[F.sum(F.col(f"p{c}") * F.col(f"q{c}")) for c in classes]).first()
            pace = [length[c] / energy[c] if energy[c] and energy[c] > 0 else 0.0 for c in classes]
            moved = moved.select("app", "users", *[(F.col(f"x{c}") + pace[c] * F.col(f"p{c}")).alias(f"x{c}") for c in classes],
                                 *[(F.col(f"r{c}") - pace[c] * F.col(f"q{c}")).alias(f"r{c}") for c in classes], *[f"p{c}" for c in classes])
            after, step = sums(moved)
            turn = [after[c] / length[c] if length[c] else 0.0 for c in classes]
            length = after
            turned = [(F.col(f"r{c}") / F.col("users") + turn[c] * F.col(f"p{c}")).alias(f"p{c}") for c in classes]
            before = path
            state, path = _written(moved.select("app", "users", *[f"x{c}" for c in classes], *[f"r{c}" for c in classes], *turned), "app-shares")
            remove_own_folder(sets.sparkSession, before)
            remove_own_folder(sets.sparkSession, moved_path)
        raise RuntimeError(f"label shares still move by {step} after {MAX_PASSES} passes")
    finally:
        links.unpersist()


def spread_labels(rows: DataFrame, labels: Sequence[str]) -> DataFrame:
    """``id, featureValue, confidenceScore`` for rows without a known label that share apps with labelled ones.

    ``rows`` holds ``id``, ``apps`` (see :func:`app_set`) and ``label``, one of
    ``labels`` or null. Common labels would win everywhere by their number alone,
    so a row gets the label with the greatest lift: its share over that among all
    labelled rows. Lifts are compared to six decimals and ties go to the first
    label. The confidence is the lift's part of the row's lifts. Repeated rows
    count each time; rows without apps, or linked to no label, give no record.
    """
    spark, classes = rows.sparkSession, range(len(labels))
    keyed, _ = _written(rows.select("id", "label", "apps", _set_key("apps").alias("key")), "app-users")
    counts = [F.count_if(F.col("label") == labels[c]).alias(f"b{c}") for c in classes]
    sets, _ = _written(keyed.groupBy("key").agg(F.first("apps").alias("apps"), F.count_if(F.col("label").isNull()).alias("unknown"), *counts), "app-sets")
    known = sets.agg(*[F.sum(f"b{c}") for c in classes]).first()
    total = sum(n or 0 for n in known)
    seen = [c for c in classes if known[c]]
    if not seen:
        return spark.createDataFrame([], rows.select("id").schema.add("featureValue", "string").add("confidenceScore", "double"))
    shares = app_shares(sets, len(labels))
    of_sets = sets.where("unknown > 0").select("key", F.explode("apps").alias("app")).join(shares, "app").groupBy("key").agg(
        *[F.avg(f"x{c}").alias(f"x{c}") for c in seen])
    # The shares of a linked row add up to one, those of any other to zero.
    linked = of_sets.where(sum((F.col(f"x{c}") for c in seen), F.lit(0.0)) > 0.5)
    lifts = linked.select("key", *[(F.col(f"x{c}") * (total / known[c])).alias(f"l{c}") for c in seen])
    best = F.array_max(F.array(*[F.round(f"l{c}", 6) for c in seen]))
    chosen = F.coalesce(*[F.when(F.round(f"l{c}", 6) == best, F.struct(F.lit(labels[c]).alias("label"), F.col(f"l{c}").alias("lift"))) for c in seen])
    spread = lifts.select("key", chosen.alias("best"), sum((F.col(f"l{c}") for c in seen), F.lit(0.0)).alias("all"))
    labelled, _ = _written(spread.select("key", F.col("best.label").alias("featureValue"), (F.col("best.lift") / F.col("all")).alias("confidenceScore")), "spread-labels")
    return keyed.where("label IS NULL").join(labelled, "key").select("id", "featureValue", "confidenceScore")


def spread_age_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age labels for users whom no source covers, from users who have the same apps installed."""
    spec = load_spec(read_table(spark, base_dir, "rule_specs"), AGE_SPEC)
    fields_only = replace(spec, rules=without_model_leaves(spec.rules))
    users = read_table(spark, base_dir, "age_sources").withColumn("id", F.col("userid").cast("string"))
    labelled = label_rows(users, fields_only, None, keep=("userid", "app_list"))
    label = F.when(F.col("_emit") & F.col("featureValue").isin(*AGE_GROUPS), F.col("featureValue"))
    rows = labelled.select(F.col("userid").alias("id"), app_set("app_list").alias("apps"), label.alias("label"))
    return spread_labels(rows, AGE_GROUPS).withColumnRenamed("id", "userid")
