import json
import math
import uuid

import pytest

from leafline.plans import jobs
from leafline.plans.labeling import ModelStore
from leafline.plans.spec import parse_spec
from leafline.sources.label_store import create_label_table, create_quarantine_table, read_partition
from leafline.workspace import fresh_dir

SPEC = json.dumps({
    "schema": "id, a, b, vec",
    "source": "packs, demo",
    "sink": "labels, demo",
    "rules": {
        "rule": "a != null",
        "left": {"rule": "GeneralRule, a, 0.9"},
        "right": {
            "rule": "b != null",
            "left": {"rule": "ModelRule, XGBoost, vec, tiny"},
        },
    },
})

NODES = "model_name string, tree_id int, class_index int, node_id int, feature_index int, threshold float, " \
        "yes_node int, no_node int, missing_node int, leaf_value float"
CATALOG = "model_name string, kind string, class_labels array<string>, num_features int, sparse boolean, " \
          "base_score double, document string, updated_at timestamp"


def store(spark):
    """A made-up one-split model: slot 0 below 0.5 favours class 0 ("7.0")."""
    nodes = spark.createDataFrame([
        ("tiny", 0, 0, 0, 0, 0.5, 1, 2, 2, None),
        ("tiny", 0, 0, 1, None, None, None, None, None, 2.0),
        ("tiny", 0, 0, 2, None, None, None, None, None, -2.0),
    ], NODES)
    catalog = spark.createDataFrame(
        [("tiny", "xgboost", ["7.0", "8.0"], 2, True, 0.0, None, None)], CATALOG)
    return ModelStore(spark, catalog, nodes)


# Packed rows made up for the test, some deliberately malformed.
PACKS = [
    ("p1", "1_x_", "20260301"),                 # field leaf
    ("p2", "_x_[[-1,2],[0,0.1]]", "20260301"),  # model leaf, class "7.0"
    ("p3", "_x_[[-1,2],[0,0.9]]", "20260301"),  # model leaf, class "8.0"
    ("p4", "_x_oops", "20260301"),              # model leaf, unreadable vector: quarantined
    ("p5", "3__oops", "20260301"),              # field leaf: the bad vector does not matter
    ("p6", "__", "20260301"),                   # dropped
    ("p7", None, "20260301"),                   # null_features
    ("p8", "1_2", "20260301"),                  # field_count
    ("p1", "1_x_", "20260301"),                 # repeat
    ("p9", "5__", "20260302"),                  # other day
]


def packs_df(spark):
    return spark.createDataFrame([(i, f, d, "demo") for i, f, d in PACKS], "id string, features_str string, dt string, model string")


def tables(spark):
    suffix = uuid.uuid4().hex[:8]
    label, quarantine = f"labels_{suffix}", f"quarantine_{suffix}"
    create_label_table(spark, label, fresh_dir(spark, "labels"))
    create_quarantine_table(spark, quarantine, fresh_dir(spark, "quarantine"))
    return label, quarantine


def test_label_job_writes_records_and_quarantine(spark):
    label, quarantine = tables(spark)
    st = store(spark)
    spec = parse_spec("demo_v1", SPEC, {"tiny": "xgboost"})
    jobs.run_label_job(spark, spec, packs_df(spark), st, label, "20260301", quarantine)
    got = sorted((r.id, r.featureValue, round(r.confidenceScore, 6), r.source) for r in read_partition(spark, label, "20260301", "demo").collect())
    p = 1 / (1 + math.exp(-2.0))
    assert got == sorted([
        ("p1", "1", 0.9, "a"), ("p1", "1", 0.9, "a"), ("p5", "3", 0.9, "a"),
        ("p2", "7.0", round(p, 6), "vec"), ("p3", "8.0", round(p, 6), "vec"),
    ])
    bad = sorted((r.id, r.reason) for r in read_partition(spark, quarantine, "20260301", "demo").collect())
    assert bad == [("p4", "bad_vector"), ("p7", "null_features"), ("p8", "field_count")]
    # A rerun gives the same partition.
    jobs.run_label_job(spark, spec, packs_df(spark), st, label, "20260301", quarantine)
    assert read_partition(spark, label, "20260301", "demo").count() == 5


def test_backfill_resumes_after_a_stop(spark):
    spec = parse_spec("demo_v1", SPEC, {"tiny": "xgboost"})
    st = store(spark)
    label, _ = tables(spark)
    progress = fresh_dir(spark, "progress")

    class Stop(Exception):
        pass

    def stop(day):
        raise Stop(day)

    with pytest.raises(Stop):
        jobs.backfill(spark, spec, packs_df(spark), st, label, "20260301", "20260303", progress, on_day_done=stop)
    assert jobs.completed_days(spark, progress, spec.name) == {"20260301"}
    ran = jobs.backfill(spark, spec, packs_df(spark), st, label, "20260301", "20260303", progress)
    assert ran == ["20260302", "20260303"]
    whole, _ = tables(spark)
    jobs.backfill(spark, spec, packs_df(spark), st, whole, "20260301", "20260303", fresh_dir(spark, "progress"))
    a = sorted(map(tuple, spark.table(label).collect()))
    b = sorted(map(tuple, spark.table(whole).collect()))
    assert a == b and len(a) == 6


def test_preview_is_a_bounded_sample(spark):
    spec = parse_spec("demo_v1", SPEC, {"tiny": "xgboost"})
    records = jobs.day_records(packs_df(spark), spec, store(spark), "20260301")
    full = sorted(map(tuple, records.collect()))
    preview = sorted(map(tuple, jobs.preview_labels(records, 3).collect()))
    assert len(preview) == 3 and all(r in full for r in preview)


def test_relabel_days_equals_one_job_per_day(spark):
    spec = parse_spec("demo_v1", SPEC, {"tiny": "xgboost"})
    st = store(spark)
    per_day, q1 = tables(spark)
    together, q2 = tables(spark)
    # A day with no packs at all: its old partition must be emptied.
    old = spark.createDataFrame([("old", "9", 0.1, "a")], "id string, featureValue string, confidenceScore double, source string")
    from leafline.sources.label_store import overwrite_partition

    for t in (per_day, together):
        overwrite_partition(spark, old, t, "20260305", "demo")
        overwrite_partition(spark, old, t, "20260309", "other")
    for day in ["20260301", "20260302", "20260305"]:
        jobs.run_label_job(spark, spec, packs_df(spark), st, per_day, day, q1)
    jobs.relabel_days(spark, spec, packs_df(spark), st, together, ["20260302", "20260301", "20260305"], q2)
    rows = lambda t: sorted(map(tuple, spark.table(t).collect()), key=repr)
    assert rows(per_day) == rows(together)
    assert rows(q1) == rows(q2)
    assert read_partition(spark, together, "20260305", "demo").count() == 0
    assert read_partition(spark, together, "20260309", "other").count() == 1


def test_small_dense_ensembles_label_their_rows(spark):
    """A model leaf with one tree over dense vectors; a vector of another length gives no record."""
    dense_spec = parse_spec("dense_v1", SPEC, {"tiny": "xgboost"})
    nodes = spark.createDataFrame([
        ("tiny", 0, 0, 0, 0, 0.5, 1, 2, 2, None),
        ("tiny", 0, 0, 1, None, None, None, None, None, 2.0),
        ("tiny", 0, 0, 2, None, None, None, None, None, -2.0),
    ], NODES)
    catalog = spark.createDataFrame([("tiny", "xgboost", ["7.0", "8.0"], 2, False, 0.0, None, None)], CATALOG)
    st = ModelStore(spark, catalog, nodes)
    packs = spark.createDataFrame(
        [("d1", "_x_[0.1,3]", "20260301", "demo"), ("d2", "_x_[0.9,3]", "20260301", "demo"), ("d3", "_x_[1]", "20260301", "demo")],
        "id string, features_str string, dt string, model string",
    )
    records = jobs.day_records(packs, dense_spec, st, "20260301")
    got = sorted((r.id, r.featureValue, round(r.confidenceScore, 6)) for r in records.collect())
    p = round(1 / (1 + math.exp(-2.0)), 6)
    assert got == [("d1", "7.0", p), ("d2", "8.0", p)]


def test_partitioned_packs_give_the_same_labels(spark, data_dir):
    """Packs stored partitioned by day and model (the usual upstream layout)
    label exactly like the flat table, and the scan reads one partition."""
    import os

    from leafline.plans.catalog import load_spec
    from leafline.sources.tables import read_table

    base = os.path.join(data_dir, "sf0.001")
    flat = read_table(spark, base, "feature_packs")
    path = fresh_dir(spark, "packs")
    flat.write.partitionBy("dt", "model").parquet(path)
    parted = spark.read.parquet(path)
    st = ModelStore(spark, read_table(spark, base, "model_catalog"), read_table(spark, base, "ensemble_nodes"))
    spec = load_spec(read_table(spark, base, "rule_specs"), "age_group_v3", st.catalog)
    a = jobs.day_records(flat, spec, st, "20260303")
    b = jobs.day_records(parted, spec, st, "20260303")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    plan = b._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_label_day_is_one_scan_without_a_shuffle(spark):
    from leafline.workspace import fresh_dir as new_dir

    spec = parse_spec("demo_v1", SPEC, {"tiny": "xgboost"})
    path = new_dir(spark, "packs")
    packs_df(spark).write.parquet(path)
    labelled = jobs.label_day(spark.read.parquet(path), spec, store(spark), "20260301")
    plan = jobs.day_records(spark.read.parquet(path), spec, store(spark), "20260301", labelled)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
