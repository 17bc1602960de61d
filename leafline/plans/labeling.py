"""Label rows with a spec tree, model leaves included, in one pass.

Every row gets its leaf number from one ``CASE`` expression. Field leaves are
three more ``CASE`` columns. A boosted-tree leaf feeds its scorer the decoded
vector only for rows routed to it (null elsewhere), so the scorer's Arrow
batches carry almost nothing for other rows and the input is scanned once. A
PMML leaf is Column arithmetic. A custom leaf receives its rows as a DataFrame
and is the one case that reads the input a second time.

Rows whose packed text is null or has the wrong number of fields, and rows that
reach a model leaf with input the model cannot read, are quarantined with a
reason and emit nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline import LABEL_COLUMNS
from leafline.functions.packing import empty_to_null, is_decimal, split_packed
from leafline.functions.vectors import with_dense_vector, with_sparse_vector
from leafline.operators.ensemble import (
    Ensemble,
    label_of,
    load_ensemble,
    probabilities,
    top_class,
)
from leafline.operators.pmml import PmmlRegression, class_probabilities, read_pmml
from leafline.operators.routing import field_types, leaf_number
from leafline.operators.rows import keep_rows
from leafline.plans.catalog import CatalogEntry, load_catalog
from leafline.plans.spec import CustomLeaf, FieldLeaf, ModelLeaf, Spec, leaves


class ModelStore:
    """Models named by the catalog, each loaded once per store."""

    def __init__(self, spark: SparkSession, catalog: DataFrame, nodes: DataFrame | None = None):
        self.spark = spark
        self.catalog: dict[str, CatalogEntry] = load_catalog(catalog)
        self._nodes = nodes
        self._loaded: dict[str, object] = {}

    def ensemble(self, name: str) -> Ensemble:
        if name not in self._loaded:
            if self._nodes is None:
                raise ValueError("this model store has no ensemble nodes")
            self._loaded[name] = load_ensemble(self._nodes, self.catalog[name])
        return self._loaded[name]

    def pmml(self, name: str) -> PmmlRegression:
        if name not in self._loaded:
            self._loaded[name] = read_pmml(self.catalog[name].document)
        return self._loaded[name]


def with_vector_input(df: DataFrame, entry: CatalogEntry, text: str, ok: str, vec: str, where: Column) -> DataFrame:
    """Add validity and the model input of ``text`` in the entry's format, for ``where`` rows only.

    Sparse text stays as parsed pairs (the scorer expands them); dense text
    becomes an array of doubles.
    """
    if entry.sparse:
        return with_sparse_vector(df, text, ok=ok, dense=None, where=where, pairs=vec)
    return with_dense_vector(df, text, entry.num_features, ok=ok, dense=vec, where=where)


def ensemble_records(
    spark: SparkSession, ens: Ensemble, vector: Column, sparse: bool = False
) -> tuple[Column, Column]:
    """featureValue (class label text) and confidenceScore (its probability).

    All trees are walked in NumPy over Arrow batches.
    """
    probs = probabilities(spark, ens, vector, sparse=sparse)
    index, best = top_class(probs)
    return label_of(ens, index), best


def label_rows(rows: DataFrame, spec: Spec, store: ModelStore | None, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Route and label unpacked rows.

    ``rows`` holds ``id`` and the spec's fields. The result holds ``keep``,
    the label record columns, ``_leaf`` and ``reason`` (null unless the row is
    quarantined at a model leaf). Rows to emit have a null reason and reach an
    emitting leaf; see :func:`records_of`.
    """
    spark = rows.sparkSession
    if store is None and any(isinstance(lf, ModelLeaf) for lf in leaves(spec.rules)):
        raise ValueError(f"spec {spec.name!r} has model leaves; pass a ModelStore")
    staged = rows.select("*", leaf_number(spec.rules, field_types(rows)).alias("_leaf"))
    leaf = F.col("_leaf")
    value, conf, source, reason = {}, {}, {}, {}
    for k, lf in enumerate(leaves(spec.rules), start=1):
        if isinstance(lf, ModelLeaf) and lf.kind == "xgboost":
            ok, dense = f"_ok_{k}", f"_dense_{k}"
            staged = with_vector_input(staged, store.catalog[lf.model], lf.vector, ok, dense, leaf == k)
    for k, lf in enumerate(leaves(spec.rules), start=1):
        if isinstance(lf, FieldLeaf):
            value[k] = F.col(lf.field).cast("string")
            conf[k] = F.lit(float(lf.confidence))
            source[k] = F.lit(lf.field)
        elif isinstance(lf, ModelLeaf) and lf.kind == "xgboost":
            ens = store.ensemble(lf.model)
            valid = F.col(f"_ok_{k}")
            sparse = bool(store.catalog[lf.model].sparse)
            label, best = ensemble_records(spark, ens, F.col(f"_dense_{k}"), sparse=sparse)
            value[k], conf[k], source[k] = label, best, F.lit(lf.vector)
            reason[k] = F.when(~valid, F.lit("bad_vector"))
        elif isinstance(lf, ModelLeaf) and lf.kind == "pmml":
            model = store.pmml(lf.model)
            order = store.catalog[lf.model].class_labels or None
            bad = F.lit(False)
            for f in model.fields:
                if f in spec.fields:
                    bad = bad | (F.col(f).isNotNull() & ~is_decimal(F.col(f).cast("string")))
            probs = class_probabilities(model, order)
            value[k] = F.when(~F.exists(probs, lambda p: p.isNull()), F.to_json(probs))
            conf[k] = F.lit(float("nan"))
            source[k] = F.lit(None).cast("string")
            reason[k] = F.when(bad, F.lit("bad_number"))

    def case(parts: dict[int, Column], dtype: str) -> Column:
        if not parts:
            return F.lit(None).cast(dtype)
        items = list(parts.items())
        expr = F.when(leaf == items[0][0], items[0][1])
        for k, v in items[1:]:
            expr = expr.when(leaf == k, v)
        return expr.cast(dtype)

    emitting = [k for k, lf in enumerate(leaves(spec.rules), start=1) if lf is not None and not isinstance(lf, CustomLeaf)]
    reason_col = case(reason, "string")
    return staged.select(
        *[F.col(c) for c in keep],
        case(value, "string").alias("featureValue"),
        case(conf, "double").alias("confidenceScore"),
        case(source, "string").alias("source"),
        leaf.alias("_leaf"),
        reason_col.alias("reason"),
        (reason_col.isNull() & leaf.isin(emitting)).alias("_emit"),
    )


def custom_leaf_records(rows: DataFrame, spec: Spec) -> list[DataFrame]:
    """Records of custom leaves: each leaf's function applied to its own rows."""
    out = []
    typed = None
    for k, lf in enumerate(leaves(spec.rules), start=1):
        if isinstance(lf, CustomLeaf):
            if typed is None:
                typed = rows.select("*", leaf_number(spec.rules, field_types(rows)).alias("_leaf"))
            routed = typed.where(F.col("_leaf") == k).drop("_leaf")
            records = lf.label(routed)
            missing = [c for c in LABEL_COLUMNS if c not in records.columns]
            if missing:
                raise ValueError(f"custom leaf {lf.name!r} must return {LABEL_COLUMNS}; missing {missing}")
            out.append(
                records.select(
                    F.col("id").cast("string"),
                    F.col("featureValue").cast("string"),
                    F.col("confidenceScore").cast("double"),
                    F.col("source").cast("string"),
                )
            )
    return out


def records_of(labelled: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The label records of a labelled projection (rows with ``_emit``)."""
    return keep_rows(labelled, F.col("_emit"), [*keep, *LABEL_COLUMNS])


def unpack_for_labelling(packs: DataFrame, spec: Spec, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Unpack packed rows by the spec schema, keeping every row.

    ``_pack_reason`` is ``null_features`` or ``field_count`` for rows that do
    not unpack (their fields are null), else null.
    """
    parts = split_packed("features_str")
    n = len(spec.fields)
    reason = F.when(F.col("features_str").isNull(), F.lit("null_features")).when(
        F.size(parts) != n, F.lit("field_count")
    )
    return packs.select(
        *[F.col(c) for c in keep],
        F.col("features_str"),
        *[empty_to_null(F.get(parts, i)).alias(f) for i, f in enumerate(spec.fields)],
        reason.alias("_pack_reason"),
    )


def label_packs(
    packs: DataFrame, spec: Spec, store: ModelStore | None, keep: tuple[str, ...] = ("id",)
) -> DataFrame:
    """Unpack, route, score and quarantine packed rows in one projection.

    The result holds ``keep``, ``features_str``, the record columns, ``reason``
    (quarantine reason or null) and ``_emit`` (the row yields a record).
    """
    keep_all = tuple(dict.fromkeys((*keep, "id")))
    wide = unpack_for_labelling(packs, spec, keep_all)
    labelled = label_rows(wide, spec, store, keep=(*keep_all, "features_str", "_pack_reason"))
    reason = F.coalesce(F.col("_pack_reason"), F.col("reason"))
    return labelled.select(
        *keep_all,
        "features_str",
        "featureValue",
        "confidenceScore",
        "source",
        "_leaf",
        reason.alias("reason"),
        (F.col("_emit") & F.col("_pack_reason").isNull()).alias("_emit"),
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)
