import json
from datetime import datetime, timezone

from leafline.plans.spec import parse_spec
from leafline.streaming.arrivals import run_until_idle
from leafline.streaming.corrections import BAD_ROWS, current_labels, start_corrections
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
    made = [(i, text, dt, "demo", datetime(2026, 3, day, hour, tzinfo=timezone.utc)) for i, text, dt, day, hour in rows]
    spark.createDataFrame(made, SCHEMA).coalesce(1).write.parquet(f"{folder}/landed={name}")


def test_later_deliveries_correct_earlier_ones(spark):
    # Packed rows made up for the test, some of them deliberately malformed.
    spec = parse_spec("demo_v1", SPEC)
    root = fresh_dir(spark, "corrections-test")
    landing, changes, bad, ckpt = (f"{root}/{x}" for x in ("landing", "changes", "bad", "checkpoint"))

    kept = []

    def run():
        queries = start_corrections(spark, landing, spec, None, changes, bad, ckpt)
        run_until_idle(queries)
        kept.extend(state["numRowsTotal"] for batch in queries[0].recentProgress for state in batch["stateOperators"])
        return {(r.id, r.dt): (r.featureValue, r.source) for r in current_labels(spark, changes).collect()}

    land(spark, landing, "f1", [
        ("u1", "1_", "20260301", 2, 1), ("u1", "2_", "20260301", 2, 0), ("u2", "_2", "20260301", 2, 0), ("u3", "3_", "20260301", 2, 0),
        ("tie", "8_", "20260301", 2, 0), ("tie", "10_", "20260301", 2, 0), ("ahead", "1_", "20990101", 2, 0), ("x", "1_", "2026-3-1", 2, 0), ("y", None, "20260301", 2, 0)])
    first = {("u1", "20260301"): ("1", "a"), ("u2", "20260301"): ("2", "b"), ("u3", "20260301"): ("3", "a"),
             ("tie", "20260301"): ("10", "a"), ("ahead", "20990101"): ("1", "a")}
    assert run() == first
    assert run() == first
    # One correction, one withdrawal, an older and a malformed delivery that change nothing, and one after the end of corrections.
    land(spark, landing, "f2", [
        ("u1", "_7", "20260301", 14, 23), ("u2", "_", "20260301", 3, 0), ("u3", "9_", "20260301", 1, 0), ("u3", "9_9_9", "20260301", 5, 0),
        ("u3", "9_", "20260301", 15, 0), ("u1", "4_", "20260302", 3, 0)])
    want = first | {("u1", "20260301"): ("7", "b"), ("u1", "20260302"): ("4", "a")}
    del want["u2", "20260301"]
    assert run() == want
    # A month later the old days are closed and their state is gone; their labels stay.
    land(spark, landing, "f3", [("u1", "5_", "20260330", 31, 0)])
    land(spark, landing, "f4", [("u1", "6_", "20260330", 31, 1), ("u3", "9_", "20260301", 31, 0)])
    assert run() == want | {("u1", "20260330"): ("6", "a")}
    assert kept[0] == 5 and kept[-1] == 1
    rows = spark.read.schema(BAD_ROWS).parquet(bad).collect()
    assert sorted((r.id, r.reason) for r in rows) == [("u3", "field_count"), ("u3", "too_late"), ("u3", "too_late"), ("x", "bad_date"), ("y", "null_features")]
