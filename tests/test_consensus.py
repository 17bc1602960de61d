"""Consensus labels and learned confidences against plain Python, row by row."""

import json
import math

from leafline.operators import consensus

STATUSES = ("divorced", "married", "single", "widowed")


def plain_consensus(rows):
    """The same estimate without grouping: every row is weighed on its own."""
    r, p = [0.8] * 4, dict.fromkeys(STATUSES, 0.25)
    while True:
        weights = []
        for row in rows:
            w = {c: p[c] * math.prod(r[s] if v == c else (1 - r[s]) / 3 for s, v in enumerate(row) if v) for c in STATUSES}
            weights.append({c: x / sum(w.values()) for c, x in w.items()})
        p2 = {c: sum(w[c] for w in weights) / len(rows) for c in STATUSES}
        r2 = [(1 + sum(w[row[s]] for w, row in zip(weights, rows) if row[s])) / (2 + sum(1 for row in rows if row[s])) for s in range(4)]
        moved = max([abs(p2[c] - p[c]) for c in STATUSES] + [abs(a - b) for a, b in zip(r, r2)])
        p, r = p2, r2
        if moved <= 1e-9:
            return weights, r


def test_consensus_matches_a_plain_estimate(spark, data_dir):
    for scale in ("odd", "sf0.001"):
        base = f"{data_dir}/{scale}"
        packs = spark.read.parquet(f"{base}/feature_packs.parquet").where("model = 'marital_status' AND features_str IS NOT NULL").collect()
        ids, rows = [], []
        for pack in packs:
            parts = pack.features_str.split("_")
            values = tuple(v if (v := part.strip(" ").lower()) in STATUSES else None for part in parts)
            if len(parts) == 4 and any(values):
                ids.append((pack.id, pack.dt))
                rows.append(values)
        weights, reliability = plain_consensus(rows)
        want = sorted((*map(str, i), *max(((c, round(x, 6)) for c, x in w.items()), key=lambda e: e[1])) for i, w in zip(ids, weights))
        got = consensus.marital_consensus_labels(spark, base).collect()
        assert sorted((str(r.id), str(r.dt), r.featureValue, round(r.confidenceScore, 6)) for r in got) == want
        learned = [r.reliability for r in consensus.source_reliability(spark, base).collect()]
        assert all(abs(a - b) < 1e-6 for a, b in zip(learned, reliability)) and len(learned) == 4


def test_no_marital_values_give_no_labels(spark, tmp_path, data_dir):
    for table in ("feature_packs", "rule_specs"):
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
        (rows.limit(0) if table == "feature_packs" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    assert consensus.marital_consensus_labels(spark, str(tmp_path)).collect() == []
