"""PMML regression classifiers as Column arithmetic.

The model document is read once on the driver; its coefficients become a
linear expression per class and the normalization a Column function, so scoring
runs in generated JVM code with no per-row library.

A classifier is a ``RegressionModel`` with normalization ``logit``, ``softmax``,
``simplemax`` or ``none`` and numeric predictors. ``MiningField`` missing-value
replacements apply to its inputs; a missing field without a replacement makes
the probabilities null. Other model elements are refused by name.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


class PmmlError(ValueError):
    pass


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


@dataclass(frozen=True)
class RegressionTable:
    category: str
    intercept: float
    coefficients: tuple[tuple[str, float, float], ...]  # (field, coefficient, exponent)


@dataclass(frozen=True)
class PmmlRegression:
    normalization: str
    tables: tuple[RegressionTable, ...]
    replacements: dict
    fields: tuple[str, ...]

    def categories(self) -> list[str]:
        return [t.category for t in self.tables]


MODEL_ELEMENTS = {
    "RegressionModel", "TreeModel", "MiningModel", "NeuralNetwork", "NaiveBayesModel", "SupportVectorMachineModel",
    "GeneralRegressionModel", "RuleSetModel", "Scorecard", "ClusteringModel", "NearestNeighborModel",
    "AssociationModel", "SequenceModel", "TextModel", "TimeSeriesModel", "BayesianNetworkModel", "GaussianProcessModel",
}


def read_pmml(document: str) -> PmmlRegression:
    """Read the regression classifier of a PMML document; refuse anything else."""
    root = ET.fromstring(document)
    models = [el for el in root if _local(el.tag) in MODEL_ELEMENTS]
    if not models:
        raise PmmlError("the document holds no model element")
    if _local(models[0].tag) != "RegressionModel":
        raise PmmlError(f"{_local(models[0].tag)} is not supported")
    return _read_regression(models[0])


def _mining_fields(model) -> tuple[dict, list]:
    replacements, fields = {}, []
    for el in model:
        if _local(el.tag) != "MiningSchema":
            continue
        for mf in el:
            if _local(mf.tag) == "MiningField" and mf.get("usageType", "active") == "active":
                fields.append(mf.get("name"))
                if mf.get("missingValueReplacement") is not None:
                    replacements[mf.get("name")] = float(mf.get("missingValueReplacement"))
    return replacements, fields


def _read_regression(model) -> PmmlRegression:
    if model.get("functionName") != "classification":
        raise PmmlError("only classification regression models are supported")
    norm = model.get("normalizationMethod", "none")
    if norm not in ("logit", "softmax", "simplemax", "none"):
        raise PmmlError(f"normalization {norm!r} is not supported")
    replacements, fields = _mining_fields(model)
    tables = []
    for tbl in model:
        if _local(tbl.tag) != "RegressionTable":
            continue
        coefs = []
        for p in tbl:
            tag = _local(p.tag)
            if tag == "NumericPredictor":
                coefs.append((p.get("name"), float(p.get("coefficient")), float(p.get("exponent", "1"))))
            elif tag in ("CategoricalPredictor", "PredictorTerm"):
                raise PmmlError(f"{tag} is not supported")
        tables.append(RegressionTable(tbl.get("targetCategory"), float(tbl.get("intercept", "0")), tuple(coefs)))
    if len(tables) < 2:
        raise PmmlError("a classifier needs a regression table per category")
    return PmmlRegression(norm, tuple(tables), replacements, tuple(fields))


def _input(model: PmmlRegression, name: str) -> Column:
    x = F.col(name).try_cast("double")
    if name in model.replacements:
        return F.coalesce(x, F.lit(model.replacements[name]))
    return x


def linear(model: PmmlRegression, table: RegressionTable) -> Column:
    """The table's linear predictor; null when a field without replacement is missing."""
    z = F.lit(table.intercept)
    for name, coef, exp in table.coefficients:
        x = _input(model, name)
        term = x if exp == 1.0 else F.pow(x, F.lit(exp))
        z = z + F.lit(coef) * term
    return z


def class_probabilities(model: PmmlRegression, order: list[str] | tuple[str, ...] | None = None) -> Column:
    """``array<double>`` of class probabilities in ``order`` (default: the model's own order)."""
    zs = [linear(model, t) for t in model.tables]
    cats = model.categories()
    norm = model.normalization
    if norm == "softmax":
        top = F.greatest(*zs)
        exps = [F.exp(z - top) for z in zs]
        total = exps[0]
        for e in exps[1:]:
            total = total + e
        probs = [e / total for e in exps]
    else:
        head = zs[:-1]
        if norm == "logit":
            head = [F.lit(1.0) / (F.lit(1.0) + F.exp(-z)) for z in head]
        elif norm == "simplemax":
            total = head[0]
            for z in head[1:]:
                total = total + z
            head = [z / total for z in head]
        rest = F.lit(1.0)
        for p in head:
            rest = rest - p
        probs = head + [rest]
    by_cat = dict(zip(cats, probs))
    order = list(order) if order else cats
    missing = [c for c in order if c not in by_cat]
    if missing:
        raise PmmlError(f"model has no table for categories {missing}")
    return F.array(*[by_cat[c] for c in order])


def probability_of(model: PmmlRegression, category: str) -> Column:
    """The probability of one category."""
    cats = model.categories()
    return F.get(class_probabilities(model), cats.index(category))
