"""Route rows through a rule tree in one projection.

The tree becomes a single ``CASE`` expression that numbers the leaf each row
reaches (leaves are numbered 1, 2, ... in pre-order, dropping children
included). Runs of right-hand branches become one flat chain of ``WHEN`` arms,
so deep trees do not nest deeply. Field leaves then become three more ``CASE``
columns over that number: one scan, no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leafline.functions.conditions import condition
from leafline.plans.spec import Branch, FieldLeaf, Node, leaves

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("featureValue", T.StringType()),
        T.StructField("confidenceScore", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]
)


def field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def leaf_number(tree: Node | None, types: dict[str, T.DataType] | None = None) -> Column:
    """An int Column: the number of the leaf each row reaches (never null)."""
    counter = [0]

    def compile_(node: Node | None) -> Column:
        if not isinstance(node, Branch):
            counter[0] += 1
            return F.lit(counter[0])
        arms: list[tuple[Column, Column]] = []
        cur: Node | None = node
        while isinstance(cur, Branch):
            cond = condition(cur.condition, types)
            arms.append((cond, compile_(cur.left)))
            cur = cur.right
        otherwise = compile_(cur)
        expr = F.when(arms[0][0], arms[0][1])
        for cond, value in arms[1:]:
            expr = expr.when(cond, value)
        return expr.otherwise(otherwise)

    return compile_(tree).cast("int")


def _case(leaf: Column, pairs: list[tuple[int, Column]], dtype: str) -> Column:
    if not pairs:
        return F.lit(None).cast(dtype)
    expr = F.when(leaf == pairs[0][0], pairs[0][1])
    for k, v in pairs[1:]:
        expr = expr.when(leaf == k, v)
    return expr.cast(dtype)


def field_leaf_records(tree: Node, leaf_col: str = "_leaf") -> tuple[Column, Column, Column, list[int]]:
    """featureValue, confidenceScore and source Columns for the field leaves.

    Returns the three Columns (null on other leaves) and the field-leaf numbers.
    """
    leaf = F.col(leaf_col)
    values, confs, sources, numbers = [], [], [], []
    for k, lf in enumerate(leaves(tree), start=1):
        if isinstance(lf, FieldLeaf):
            numbers.append(k)
            values.append((k, F.col(lf.field).cast("string")))
            confs.append((k, F.lit(float(lf.confidence))))
            sources.append((k, F.lit(lf.field)))
    return (
        _case(leaf, values, "string"),
        _case(leaf, confs, "double"),
        _case(leaf, sources, "string"),
        numbers,
    )


def assign_leaves(df: DataFrame, tree: Node, keep: list[str] | None = None, leaf_col: str = "leaf") -> DataFrame:
    """Add the leaf number each row reaches."""
    cols = [F.col(c) for c in keep] if keep is not None else [F.col("*")]
    return df.select(*cols, leaf_number(tree, field_types(df)).alias(leaf_col))


def tree_label(df: DataFrame, tree: Node) -> DataFrame:
    """Label rows with a tree of conditions and field leaves.

    Rows reaching any other leaf (a model, or a dropping child) emit nothing.
    At most one record per row; duplicates in the input stay duplicates.
    """
    staged = df.select("*", leaf_number(tree, field_types(df)).alias("_leaf"))
    value, conf, source, numbers = field_leaf_records(tree)
    if not numbers:
        return staged.sparkSession.createDataFrame([], LABEL_SCHEMA)
    return staged.where(F.col("_leaf").isin(numbers)).select(
        F.col("id").cast("string").alias("id"),
        value.alias("featureValue"),
        conf.alias("confidenceScore"),
        source.alias("source"),
    )


def branch_split(df: DataFrame, cond: str | Column) -> tuple[DataFrame, DataFrame]:
    """Two disjoint parts covering the input: rows where the condition holds,
    and all others, including rows where it cannot be decided."""
    c = condition(cond, field_types(df))
    return df.where(c), df.where(~c)


def branch_side(df: DataFrame, cond: str | Column, side_col: str = "side") -> DataFrame:
    """Tag every row ``"left"`` when the condition holds, else ``"right"``."""
    c = condition(cond, field_types(df))
    return df.withColumn(side_col, F.when(c, F.lit("left")).otherwise(F.lit("right")))
