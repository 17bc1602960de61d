import math

from leafline.operators import labels
from leafline.workspace import fresh_dir

SCHEMA = "id string, featureValue string, confidenceScore double, source string, dt string, model string"
NAN = float("nan")

# Label records made up for the test: repeats, a placeholder id, NaN confidences and a null source.
ROWS = [
    ("u1", "3", 0.99, "jr_age", "20260302", "age_group"),
    ("u1", "3", 0.99, "jr_age", "20260302", "age_group"),
    ("u1", "3.0", 0.7, "vector", "20260303", "age_group"),
    ("u2", "1", 0.95, "jl_age", "20260303", "age_group"),
    ("0", "[0.9, 0.1]", NAN, None, "20260303", "risk_score"),
    ("0", "[0.2, 0.8]", NAN, None, "20260303", "risk_score"),
    ("0", "oops", NAN, None, "20260302", "risk_score"),
]


def base(spark):
    path = fresh_dir(spark, "labels-base")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{path}/label_store.parquet")
    return path


def test_confident_labels_never_pass_nan(spark):
    got = sorted(r.id + r.dt for r in labels.confident_labels(spark, base(spark)).collect())
    assert got == ["u120260302", "u120260302", "u220260303"]


def test_summary_ignores_nan_in_the_mean(spark):
    got = {(r.dt, r.model, r.source): r for r in labels.label_source_summary(spark, base(spark)).collect()}
    risk = got[("20260303", "risk_score", None)]
    assert (risk.rows, risk.distinct_ids, risk.mean_confidence, risk.nan_rows) == (2, 1, None, 2)
    jr = got[("20260302", "age_group", "jr_age")]
    assert (jr.rows, jr.distinct_ids, jr.mean_confidence, jr.nan_rows) == (2, 1, 0.99, 0)


def test_latest_records_and_day_diff(spark):
    b = base(spark)
    latest = sorted((r.id, r.dt, r.featureValue) for r in labels.latest_labels(spark, b).collect())
    assert latest == [("0", "20260303", "[0.2, 0.8]"), ("0", "20260303", "[0.9, 0.1]"),
                      ("u1", "20260303", "3.0"), ("u2", "20260303", "1")]
    diff = [tuple(r) for r in labels.label_day_diff(spark, b).collect()]
    assert diff == [("u1", ["3"], ["3.0"])]


def test_probability_records(spark):
    got = {(r.dt, r.p0): r for r in labels.risk_label_probabilities(spark, base(spark)).collect()}
    assert got[("20260303", 0.9)].p1 == 0.1 and got[("20260302", None)].p1 is None
    assert all(r.confidence_is_nan for r in got.values())
