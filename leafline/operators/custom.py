"""User-supplied leaves: plug your own rule into a spec tree.

A :class:`~leafline.plans.spec.CustomLeaf` holds a function from the rows
routed to it (with all spec fields) to label records. The example below adds a
last-resort rule to the marital tree: rows with no bank, insurance or resume
value, which the spec drops, take the survey answer after trimming and lower-
casing it, with a low confidence, when it is a known status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.packing import unpack
from leafline.plans.catalog import load_spec
from leafline.plans.jobs import label_wide_rows
from leafline.plans.spec import Branch, CustomLeaf, Node
from leafline.sources.tables import packs_of_model, read_table

MARITAL_STATUSES = ("married", "single", "divorced", "widowed")


def survey_fallback(rows: DataFrame, confidence: float = 0.6) -> DataFrame:
    """Records from the cleaned survey answer; unknown answers emit nothing."""
    cleaned = F.lower(F.trim(F.col("survey_marital")))
    return rows.where(cleaned.isin(*MARITAL_STATUSES)).select(
        "id",
        cleaned.alias("featureValue"),
        F.lit(confidence).alias("confidenceScore"),
        F.lit("survey_marital").alias("source"),
    )


def fill_dropping_children(node: Node | None, leaf: CustomLeaf) -> Node:
    """The same tree with every omitted child replaced by ``leaf``."""
    if node is None:
        return leaf
    if isinstance(node, Branch):
        return Branch(node.condition, fill_dropping_children(node.left, leaf), fill_dropping_children(node.right, leaf))
    return node


def custom_leaf_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marital labels of all days with the survey fallback in the spec's dropping child."""
    spec = load_spec(read_table(spark, base_dir, "rule_specs"), "marital_status_v2")
    tree = fill_dropping_children(spec.rules, CustomLeaf(survey_fallback, "survey_fallback"))
    from dataclasses import replace

    custom_spec = replace(spec, rules=tree)
    rows = unpack(packs_of_model(read_table(spark, base_dir, "feature_packs"), spec.source_model), spec.fields)
    return label_wide_rows(rows, custom_spec, None)
