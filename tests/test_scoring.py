"""Model and vector reports against plain Python, row by row."""

import json
import math
import re
import xml.etree.ElementTree as ET
from collections import Counter

import numpy as np
import pytest

from leafline.operators import apps, scoring, training

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
SOURCES = ("jr_age", "xinan_age", "jl_age", "umc_age", "yc_age")


def dense_of(text):
    """The slots of valid sparse text, or None."""
    try:
        pairs = json.loads(text or "")
        (_, size), *rest = pairs
        if size != int(size) or size < 0 or any(not 0 <= int(i) < size or i < 0 for i, _ in rest):
            return None
        out = [0.0] * int(size)
        for i, v in rest:
            out[int(i)] = float(v)
        return out
    except (ValueError, TypeError):
        return None


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def users(spark, base):
    """Rows with a readable vector, and the slots of it."""
    rows = spark.read.parquet(f"{base}/age_sources.parquet").collect()
    return [(r, d) for r in rows if (d := dense_of(r.vector)) is not None]


@pytest.fixture(scope="module")
def app_model(spark, base):
    """Class probabilities of a vector by walking the stored trees node by node."""
    entry = spark.read.parquet(f"{base}/model_catalog.parquet").where("model_name = 'age_applist_v3'").first()
    nodes = spark.read.parquet(f"{base}/ensemble_nodes.parquet").where("model_name = 'age_applist_v3'").collect()
    table = {(n.tree_id, n.node_id): n for n in nodes}
    roots = {n.tree_id: n.class_index for n in nodes}

    def score(vector):
        margins = [entry.base_score] * len(entry.class_labels)
        for tree, group in roots.items():
            node = table[tree, 0]
            while node.leaf_value is None:
                value = np.float32(vector[node.feature_index]) if node.feature_index < len(vector) else np.float32("nan")
                node = table[tree, node.missing_node if np.isnan(value) else node.yes_node if value < np.float32(node.threshold) else node.no_node]
            margins[group] += node.leaf_value
        powers = [math.exp(m - max(margins)) for m in margins]
        return entry.class_labels, [p / sum(powers) for p in powers]

    return score


def test_app_model_reports(spark, base, users, app_model):
    labels, every, agree = [], [], {s: [0, 0] for s in SOURCES}
    for user, vector in users:
        names, probs = app_model(vector)
        best = max(range(len(probs)), key=probs.__getitem__)
        labels.append((str(user.userid), names[best], round(probs[best], 6), "vector"))
        every += [(user.userid, k, name, round(p, 6)) for k, (name, p) in enumerate(zip(names, probs))]
        for s in SOURCES:
            text = (user[s] or "").strip(" ")
            if DECIMAL.fullmatch(text):
                agree[s][0] += 1
                agree[s][1] += float(text) == float(names[best])
    got = scoring.app_model_labels(spark, base).collect()
    assert Counter((r.id, r.featureValue, round(r.confidenceScore, 6), r.source) for r in got) == Counter(labels)
    got = scoring.ensemble_class_probabilities(spark, base).collect()
    assert Counter((r.userid, r.class_index, r.class_label, round(r.probability, 6)) for r in got) == Counter(every)
    got = scoring.model_vs_source_agreement(spark, base).collect()
    assert {r.source: [r.both_rows, r.agree_rows] for r in got} == agree
    assert all(r.agreement_rate == r.agree_rows / r.both_rows for r in got if r.both_rows)


def test_vectors_decode_and_encode(spark, base, users):
    want = Counter((u.userid, u.updated_at, tuple(d)) for u, d in users)
    assert Counter((r.userid, r.updated_at, tuple(r.dense)) for r in apps.decode_app_vectors(spark, base).collect()) == want
    encoded = apps.encode_sparse_vectors(spark, base).collect()
    assert Counter((r.userid, r.updated_at, tuple(dense_of(r.sparse))) for r in encoded) == want
    for r in encoded:
        header, *pairs = json.loads(r.sparse)
        assert header[0] == -1.0 and all(v != 0 for _, v in pairs) and pairs == sorted(pairs)


def packs_of(spark, base, model, parts):
    rows = spark.read.parquet(f"{base}/feature_packs.parquet").where(f"model = '{model}'").collect()
    split = [(r, r.features_str.split("_")) for r in rows if r.features_str is not None]
    return [(r, [p or None for p in fields]) for r, fields in split if len(fields) == parts]


def test_risk_probabilities_follow_the_formula(spark, base):
    document = spark.read.parquet(f"{base}/model_catalog.parquet").where("model_name = 'risk_lr_v7'").first().document
    root = ET.fromstring(document)
    tagged = lambda tag: [e for e in root.iter() if e.tag.endswith(tag)]
    fill = {e.get("name"): float(e.get("missingValueReplacement")) for e in tagged("MiningField") if e.get("missingValueReplacement")}
    table = next(t for t in tagged("RegressionTable") if t.get("targetCategory") == "1")
    spec = json.loads(spark.read.parquet(f"{base}/rule_specs.parquet").where("spec_name = 'risk_score_v7'").first().spec)
    names = [n.strip() for n in spec["schema"].split(",")][1:]
    want = []
    for row, fields in packs_of(spark, base, "risk_score", 20):
        if all(v is None or DECIMAL.fullmatch(v) for v in fields):
            value = {n: fill.get(n) if v is None else float(v) for n, v in zip(names, fields)}
            terms = [(float(p.get("coefficient")), value[p.get("name")]) for p in table]
            known = all(x is not None for _, x in terms)
            z = float(table.get("intercept")) + sum(c * x for c, x in terms) if known else None
            want.append((row.id, row.dt, round(1 / (1 + math.exp(-z)), 6) if known else None))
    assert want and Counter((r.id, r.dt, r.p if r.p is None else round(r.p, 6)) for r in scoring.pmml_risk_scores(spark, base).collect()) == Counter(want)


def test_fallback_model_labels_the_rows_no_source_covers(spark, base):
    want = Counter()
    for row, (*sources, vector) in packs_of(spark, base, "age_group", 6):
        if row.dt == "20260307" and not any(sources) and dense_of(vector) is not None:
            want[row.id] += 1
    got = training.age_fallback_labels(spark, base).collect()
    assert want and Counter(r.id for r in got) == want
    assert all(re.fullmatch(r"[0-8]\.0", r.featureValue) and 1 / 9 <= r.confidenceScore <= 1 and r.source == "vector" for r in got)
