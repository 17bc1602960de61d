"""Validation of packed rows against the layouts their specs declare.

A layout says how many fields a model's packed text holds and which fields must
be readable by the model leaves: sparse or dense vector text for boosted-tree
leaves, decimal numbers for PMML leaves. The first failing check names the
row's quarantine reason.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.packing import empty_to_null, is_decimal, split_packed
from leafline.functions.vectors import dense_checks, parse_dense, parse_sparse, sparse_checks
from leafline.operators.rows import keep_rows
from leafline.plans.catalog import CatalogEntry
from leafline.plans.spec import ModelLeaf, Spec, leaves

REASONS = ("null_features", "field_count", "bad_vector", "bad_number")


@dataclass(frozen=True)
class PackLayout:
    model: str
    fields: tuple[str, ...]
    sparse_vectors: tuple[str, ...] = ()
    dense_vectors: tuple[tuple[str, int], ...] = ()
    numeric: tuple[str, ...] = ()


def pmml_fields(document: str) -> list[str]:
    """Active (non-target) input fields of a PMML document."""
    root = ET.fromstring(document)
    out = []
    for el in root.iter():
        if el.tag.rsplit("}", 1)[-1] == "MiningField" and el.get("usageType", "active") == "active":
            out.append(el.get("name"))
    return out


def layout_of(spec: Spec, catalog: dict[str, CatalogEntry]) -> PackLayout:
    """The packed layout a spec reads, with the model inputs its leaves need."""
    sparse, dense, numeric = [], [], []
    for lf in leaves(spec.rules):
        if not isinstance(lf, ModelLeaf):
            continue
        entry = catalog[lf.model]
        if lf.kind == "xgboost":
            if entry.sparse:
                sparse.append(lf.vector)
            else:
                dense.append((lf.vector, entry.num_features))
        elif lf.kind == "pmml":
            numeric.extend(f for f in pmml_fields(entry.document) if f in spec.fields and f not in numeric)
    return PackLayout(spec.source_model, spec.fields, tuple(sparse), tuple(dense), tuple(numeric))


def _part(parts: Column, layout: PackLayout, field: str) -> Column:
    return empty_to_null(F.get(parts, layout.fields.index(field)))


def with_quarantine_reason(packs: DataFrame, layouts: dict[str, PackLayout]) -> DataFrame:
    """Packed rows with ``reason``: the first failing check, or null.

    Rows of models without a layout are only checked for missing text. The packed text is split once and each vector part is parsed once into a
    column of its own; the checks then read those columns.
    """
    parts = split_packed("features_str")
    staged = packs.select(
        "id", "dt", "model", "features_str", parts.alias("_parts")
    )
    model = F.col("model")
    vector_texts, parsed = [], []
    for m, lay in layouts.items():
        fits = (model == m) & (F.size("_parts") == len(lay.fields))
        for f in lay.sparse_vectors:
            name = f"_s_{m}_{f}"
            vector_texts.append(F.when(fits, _part(F.col("_parts"), lay, f)).alias(name))
            parsed.append((m, name, "sparse", None))
        for f, n in lay.dense_vectors:
            name = f"_d_{m}_{f}"
            vector_texts.append(F.when(fits, _part(F.col("_parts"), lay, f)).alias(name))
            parsed.append((m, name, "dense", n))
    staged = staged.select("*", *vector_texts)
    staged = staged.select(
        "*",
        *[
            (parse_sparse(F.col(name)) if kind == "sparse" else parse_dense(F.col(name))).alias(name + "_json")
            for _, name, kind, _ in parsed
        ],
    )

    def reason_for(m: str, lay: PackLayout) -> Column:
        bad_vector = F.lit(False)
        for pm, name, kind, n in parsed:
            if pm != m:
                continue
            text, js = F.col(name), F.col(name + "_json")
            ok = sparse_checks(js) if kind == "sparse" else dense_checks(js, n)
            bad_vector = bad_vector | (text.isNotNull() & ~ok)
        bad_number = F.lit(False)
        for f in lay.numeric:
            v = _part(F.col("_parts"), lay, f)
            bad_number = bad_number | (v.isNotNull() & ~is_decimal(v))
        return (
            F.when(F.size("_parts") != len(lay.fields), F.lit("field_count"))
            .when(bad_vector, F.lit("bad_vector"))
            .when(bad_number, F.lit("bad_number"))
        )

    reason = F.when(F.col("features_str").isNull(), F.lit("null_features"))
    for m, lay in layouts.items():
        reason = reason.when(model == m, reason_for(m, lay))
    return staged.select("id", "dt", "model", "features_str", reason.alias("reason"))


def quarantine_rows(packs: DataFrame, layouts: dict[str, PackLayout]) -> DataFrame:
    """Every bad packed row with its first failing check, in one scan."""
    checked = with_quarantine_reason(packs, layouts)
    return keep_rows(checked, F.col("reason").isNotNull(), ["id", "dt", "model", "features_str", "reason"])
