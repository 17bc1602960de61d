"""How a day's packed rows fare under each model's current spec.

For every (dt, model) partition, each packed row ends in exactly one outcome:
labelled by a field leaf, labelled by a model leaf, dropped by the tree, or
quarantined with a reason. Watching these shares day by day shows when a spec
change, an upstream format change or a broken source moves rows between
outcomes. Model scores are not computed: only the leaf each row reaches and
whether its model input is readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.operators.rows import keep_rows
from leafline.plans.catalog import current_specs
from leafline.plans.labeling import ModelStore, label_packs
from leafline.plans.spec import CustomLeaf, FieldLeaf, ModelLeaf, leaves
from leafline.sources.tables import packs_of_model, read_table


def leaf_kind(spec, leaf: F.Column) -> F.Column:
    kinds = []
    for k, lf in enumerate(leaves(spec.rules), start=1):
        kind = (
            "field" if isinstance(lf, FieldLeaf)
            else "model" if isinstance(lf, ModelLeaf)
            else "custom" if isinstance(lf, CustomLeaf)
            else "dropped"
        )
        kinds.append((k, kind))
    expr = F.when(leaf == kinds[0][0], F.lit(kinds[0][1]))
    for k, kind in kinds[1:]:
        expr = expr.when(leaf == k, F.lit(kind))
    return expr


def label_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (dt, model, outcome) and their share of the partition."""
    packs = read_table(spark, base_dir, "feature_packs")
    store = ModelStore(spark, read_table(spark, base_dir, "model_catalog"), read_table(spark, base_dir, "ensemble_nodes"))
    chosen, _ = current_specs(read_table(spark, base_dir, "rule_specs"), store.catalog)
    parts = []
    for model, spec in sorted(chosen.items()):
        labelled = label_packs(packs_of_model(packs, model), spec, store, keep=("id", "dt"))
        outcome = F.when(F.col("reason").isNotNull(), F.concat(F.lit("quarantined:"), F.col("reason"))).otherwise(
            leaf_kind(spec, F.col("_leaf"))
        )
        parts.append(labelled.select("dt", F.lit(model).alias("model"), outcome.alias("outcome")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("dt", "model", "outcome").agg(F.count(F.lit(1)).alias("rows"))
    # A handful of outcomes per partition: the totals come from the counts
    # themselves instead of another scan of the packed table.
    total = F.sum("rows").over(Window.partitionBy("dt", "model"))
    return counts.select("dt", "model", "outcome", "rows", (F.col("rows") / total).alias("share"))


def model_leaf_drift(spark: SparkSession, base_dir: str, model: str = "age_group") -> DataFrame:
    """Per day, how the model leaf of a model's current spec labels its rows.

    One row per (dt, featureValue) among the records model leaves emit: rows,
    share of the day's model-leaf records and mean confidence. A shift in these
    shares or a falling confidence flags a drifting fallback model.
    """
    packs = read_table(spark, base_dir, "feature_packs")
    store = ModelStore(spark, read_table(spark, base_dir, "model_catalog"), read_table(spark, base_dir, "ensemble_nodes"))
    chosen, _ = current_specs(read_table(spark, base_dir, "rule_specs"), store.catalog)
    spec = chosen[model]
    model_leaves = [k for k, lf in enumerate(leaves(spec.rules), start=1) if isinstance(lf, ModelLeaf)]
    labelled = label_packs(packs_of_model(packs, model), spec, store, keep=("id", "dt"))
    scored = keep_rows(labelled, F.col("_emit") & F.col("_leaf").isin(model_leaves), ["dt", "featureValue", "confidenceScore"])
    counts = scored.groupBy("dt", "featureValue").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.when(~F.isnan("confidenceScore"), F.col("confidenceScore"))).alias("mean_confidence")
    )
    total = F.sum("rows").over(Window.partitionBy("dt"))
    return counts.select("dt", "featureValue", "rows", (F.col("rows") / total).alias("share"), "mean_confidence")
