"""Approximate and ranking reports checked against exact computations."""

import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from leafline.operators.apps import approx_top_apps
from leafline.operators.labels import approx_confidence_quantiles
from leafline.operators.packs import approx_distinct_ids, decode_spend_vectors, spend_category_index


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_ids_within_five_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    exact = {(r.dt, r.model): r.n for r in spark.read.parquet(f"{base}/feature_packs.parquet")
             .groupBy("dt", "model").agg(F.count_distinct("id").alias("n")).collect()}
    est = {(r.dt, r.model): r.ids_estimate for r in approx_distinct_ids(spark, base).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_confidence_quantiles_within_rank_error(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{base}/label_store.parquet").select("model", "source", "confidenceScore").collect():
        if not math.isnan(r.confidenceScore):
            groups[(r.model, r.source)].append(r.confidenceScore)
    got = {(r.model, r.source): (r.p50, r.p90) for r in approx_confidence_quantiles(spark, base).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        n = len(values)
        for q, v in zip((0.5, 0.9), got[key]):
            assert v in values
            below = sum(x < v for x in values) / n
            at_or_below = sum(x <= v for x in values) / n
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_top_apps_against_exact_counts(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{base}/age_sources.parquet").select("app_list").collect()
    n = len(rows)
    counts = Counter(t for r in rows if r.app_list for t in set(r.app_list.split("|")) if t)
    got = {r.token: r.users_estimate for r in approx_top_apps(spark, base).collect()}
    assert len(got) == min(20, len(counts))
    assert all(abs(got[t] - counts[t]) <= 0.001 * n for t in got)
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    assert all(t in got for t, c in counts.items() if c > twentieth + 0.002 * n)


def test_spend_category_index_against_python(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    dense = [r.dense for r in decode_spend_vectors(spark, base).where("vector_ok").collect()]
    want = {}
    for slot in range(12):
        values = sorted({v[slot] for v in dense})
        if len(values) > 10:
            continue
        others = [v for v in values if v != 0.0]
        for v in values:
            want[(slot, v)] = 0 if v == 0.0 else others.index(v) + (1 if 0.0 in values else 0)
    got = {(r.slot, r.value): r.category_index for r in spend_category_index(spark, base).collect()}
    assert got == want and want
