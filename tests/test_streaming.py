import json

from leafline.plans.spec import parse_spec
from leafline.streaming.arrivals import read_sink, run_until_idle, start_labelling
from leafline.workspace import fresh_dir

SPEC = json.dumps({
    "schema": "id, a, b",
    "source": "packs, demo",
    "sink": "labels, demo",
    "rules": {"rule": "a != null", "left": {"rule": "GeneralRule, a, 0.9"},
              "right": {"rule": "b != null", "left": {"rule": "GeneralRule, b, 0.5"}}},
})
SCHEMA = "id string, features_str string, dt string, model string, ingest_ts timestamp"


def land(spark, folder, name, rows):
    from datetime import datetime

    spark.createDataFrame([(*r, datetime(2026, 3, 2)) for r in rows], SCHEMA).coalesce(1).write.parquet(f"{folder}/landed={name}")


def test_restart_resumes_without_loss_or_repeats(spark):
    # Packed rows made up for the test, two of them deliberately malformed.
    spec = parse_spec("demo_v1", SPEC)
    root = fresh_dir(spark, "stream-test")
    landing, sink, ckpt, bad = (f"{root}/{x}" for x in ("landing", "labels", "checkpoint", "quarantine"))
    land(spark, landing, "f1", [("u1", "1_", "20260301", "demo"), ("u2", "_2", "20260301", "demo"), ("x", "1_", "20260301", "other")])
    land(spark, landing, "f2", [("u3", "_", "20260302", "demo"), ("u6", "1_2_3", "20260302", "demo"), ("u4", None, "20260302", "demo")])
    run_until_idle(start_labelling(spark, landing, spec, None, sink, ckpt, bad))
    first = sorted(map(tuple, read_sink(spark, sink).collect()))
    assert first == [("u1", "1", 0.9, "a", "20260301"), ("u2", "2", 0.5, "b", "20260301")]
    land(spark, landing, "f3", [("u5", "5_", "20260301", "demo"), ("u1", "1_", "20260301", "demo")])
    run_until_idle(start_labelling(spark, landing, spec, None, sink, ckpt, bad))
    final = sorted(map(tuple, read_sink(spark, sink).collect()))
    assert final == sorted(first + [("u5", "5", 0.9, "a", "20260301"), ("u1", "1", 0.9, "a", "20260301")])
    bad_rows = sorted(tuple(r)[:3] for r in read_sink(spark, bad).collect())
    assert bad_rows == [("u4", None, "null_features"), ("u6", "1_2_3", "field_count")]


def test_labels_only_stream(spark):
    spec = parse_spec("demo_v1", SPEC)
    root = fresh_dir(spark, "stream-test")
    landing, sink, ckpt = (f"{root}/{x}" for x in ("landing", "labels", "checkpoint"))
    land(spark, landing, "f1", [("u1", "1_", "20260301", "demo"), ("u2", None, "20260301", "demo")])
    run_until_idle(start_labelling(spark, landing, spec, None, sink, ckpt))
    assert sorted(map(tuple, read_sink(spark, sink).collect())) == [("u1", "1", 0.9, "a", "20260301")]
