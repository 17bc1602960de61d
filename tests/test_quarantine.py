"""Packed-row validation compared with a plain Python reading of the same rows."""

import json
import math
import os
import re

import pytest

from leafline.operators.packs import pack_quarantine

DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")
LAYOUT = {"age_group": 6, "marital_status": 4, "income_level": 3, "risk_score": 20}


def sparse_ok(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return False
    num = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    if not isinstance(doc, list) or not doc:
        return False
    if not all(isinstance(p, list) and len(p) == 2 and all(num(x) for x in p) for p in doc):
        return False
    size = doc[0][1]
    if math.isnan(size) or size < 0 or size != math.floor(size):
        return False
    return all(i > -1 and 0 <= int(i) < size for i, _ in doc[1:])


def dense_ok(text, n):
    try:
        doc = json.loads(text)
    except ValueError:
        return False
    return isinstance(doc, list) and len(doc) == n and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in doc)


def reason(model, text):
    if text is None:
        return "null_features"
    parts = text.split("_")
    if len(parts) != LAYOUT[model]:
        return "field_count"
    if model == "age_group" and parts[5] and not sparse_ok(parts[5]):
        return "bad_vector"
    if model == "income_level" and parts[2] and not dense_ok(parts[2], 12):
        return "bad_vector"
    if model == "risk_score" and any(p and not DECIMAL.match(p) for p in parts):
        return "bad_number"
    return None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_matches_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    packs = spark.read.parquet(f"{base}/feature_packs.parquet").collect()
    want = sorted(
        (
            (r.id, r.dt, r.model, r.features_str, reason(r.model, r.features_str))
            for r in packs
            if r.model in LAYOUT and reason(r.model, r.features_str) is not None
        ),
        key=repr,
    )
    got = sorted((tuple(r) for r in pack_quarantine(spark, base).collect()), key=repr)
    assert got == want


def test_summary_agrees_with_the_rows(spark, data_dir):
    from pyspark.sql import functions as F

    from leafline.operators.packs import quarantine_summary

    base = os.path.join(data_dir, "odd")
    packs = spark.read.parquet(f"{base}/feature_packs.parquet")
    totals = {(r.dt, r.model): r.c for r in packs.groupBy("dt", "model").agg(F.count("*").alias("c")).collect()}
    rows = pack_quarantine(spark, base).groupBy("dt", "model", "reason").agg(F.count("*").alias("n")).collect()
    want = sorted(((r.dt, r.model, r.reason, r.n, r.n / totals[(r.dt, r.model)]) for r in rows), key=repr)
    got = sorted((tuple(r) for r in quarantine_summary(spark, base).collect()), key=repr)
    assert got == want
