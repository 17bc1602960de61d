"""Job specs and model metadata, read from their small catalog tables.

Specs, the model catalog and ensembles are configuration, not data: they do not
grow with the labelled tables. They are still read through a bounded collect
that fails loudly if a table is far larger than configuration can be.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leafline.plans.spec import Spec, parse_spec, validate_spec

MAX_SPECS = 10_000
MAX_CATALOG = 10_000


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect at most ``limit`` rows; raise if there are more."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; it is not a configuration table")
    return rows


@dataclass(frozen=True)
class CatalogEntry:
    model_name: str
    kind: str
    class_labels: tuple[str, ...]
    num_features: int
    sparse: bool | None
    base_score: float | None
    document: str | None


def load_catalog(catalog: DataFrame, limit: int = MAX_CATALOG) -> dict[str, CatalogEntry]:
    """Model catalog entries by model name; a table of more than ``limit`` rows is refused."""
    rows = collect_bounded(
        catalog.select("model_name", "kind", "class_labels", "num_features", "sparse", "base_score", "document"),
        limit,
        "model_catalog",
    )
    return {
        r.model_name: CatalogEntry(
            r.model_name,
            r.kind.lower(),
            tuple(r.class_labels or ()),
            int(r.num_features),
            r.sparse,
            r.base_score,
            r.document,
        )
        for r in rows
    }


def catalog_kinds(entries: dict[str, CatalogEntry]) -> dict[str, str]:
    return {name: e.kind for name, e in entries.items()}


def load_spec(specs: DataFrame, name: str, catalog: dict[str, CatalogEntry] | None = None) -> Spec:
    """Read the spec named ``name``; raise if it is missing or cannot run."""
    rows = collect_bounded(specs.where(F.col("spec_name") == name).select("spec"), 1, f"spec {name!r}")
    if not rows:
        raise KeyError(f"no spec named {name!r}")
    return parse_spec(name, rows[0].spec, catalog_kinds(catalog) if catalog is not None else None)


def validate_specs(specs: DataFrame, catalog: dict[str, CatalogEntry]) -> list[tuple[str, str, object, list[str]]]:
    """``(spec_name, model, updated_at, problems)`` for every spec."""
    kinds = catalog_kinds(catalog)
    rows = collect_bounded(specs.select("spec_name", "model", "spec", "updated_at"), MAX_SPECS, "rule_specs")
    return [(r.spec_name, r.model, r.updated_at, validate_spec(r.spec_name, r.spec, kinds)) for r in rows]


def current_specs(
    specs: DataFrame, catalog: dict[str, CatalogEntry], limit: int = MAX_SPECS
) -> tuple[dict[str, Spec], dict[str, list[str]]]:
    """The spec each model runs: its latest valid one by ``updated_at``.

    Returns the chosen spec per model and the problems of all invalid specs by
    model, also of models that run another one. A table of more than ``limit``
    specs is refused.
    """
    rows = collect_bounded(specs.select("spec_name", "model", "spec", "updated_at"), limit, "rule_specs")
    kinds = catalog_kinds(catalog)
    chosen: dict[str, tuple[object, str, Spec]] = {}
    skipped: dict[str, list[str]] = {}
    for r in rows:
        problems = validate_spec(r.spec_name, r.spec, kinds)
        if problems:
            skipped.setdefault(r.model, []).extend(f"{r.spec_name}: {p}" for p in problems)
            continue
        key = (r.updated_at, r.spec_name)
        if r.model not in chosen or key > chosen[r.model][:2]:
            chosen[r.model] = (r.updated_at, r.spec_name, parse_spec(r.spec_name, r.spec, kinds))
    return {model: entry[2] for model, entry in chosen.items()}, skipped


def spec_validation(spark, base_dir: str) -> DataFrame:
    """Whether each job spec can run, and every reason it cannot.

    Specs are checked before any packed data is read: JSON shape, schema, node
    and leaf forms, condition syntax, fields against the schema and models
    against the catalog.
    """
    from leafline.sources.tables import read_table

    catalog = load_catalog(read_table(spark, base_dir, "model_catalog"))
    checked = validate_specs(read_table(spark, base_dir, "rule_specs"), catalog)
    return spark.createDataFrame(
        [(name, not problems, problems) for name, _, _, problems in checked],
        "spec_name string, is_valid boolean, problems array<string>",
    )
