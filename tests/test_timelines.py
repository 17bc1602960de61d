from datetime import datetime, timezone

from leafline.operators.timelines import with_known_label

NAN = float("nan")


def at(day, hour=0):
    return datetime(2026, 3, day, hour, tzinfo=timezone.utc)


def test_rows_get_the_latest_label_known_when_they_landed(spark):
    packs = spark.createDataFrame(
        [("u", "f1", "m", at(2)), ("u", "f2", "m", at(3)), ("u", "f3", "m", at(9)), ("u", "f4", "other", at(9)), ("v", "f5", "m", at(9)), ("u", "f1", "m", at(2))],
        "id string, features_str string, model string, ingest_ts timestamp")
    records = spark.createDataFrame(
        [("u", "a", 0.5, "20260301", "m"), ("u", "b", 0.5, "20260302", "m"), ("u", "a2", 0.5, "20260302", "m"), ("u", "z", NAN, "20260302", "m"),
         ("u", None, 0.9, "20260305", "m"), ("u", "c", 0.9, "20260231", "m"), ("u", "d", 0.9, "2026031", "m"), ("v", "n", NAN, "20260308", "m")],
        "id string, featureValue string, confidenceScore double, dt string, model string")
    found = {(r.features_str, r.label, r.label_dt) for r in with_known_label(packs, records.union(records)).collect()}
    assert found == {("f1", "a", "20260301"), ("f2", "a2", "20260302"), ("f3", "a2", "20260302"), ("f4", None, None), ("f5", "n", "20260308")}
    assert with_known_label(packs, records).count() == 6
