from datetime import datetime

from leafline.operators import packs
from leafline.workspace import fresh_dir

SCHEMA = "id string, features_str string, dt string, model string, ingest_ts timestamp"
T1, T2, T3 = datetime(2026, 3, 2, 5), datetime(2026, 3, 2, 6), datetime(2026, 3, 5, 1)

# Packed deliveries made up for the test: exact repeats, ties on the landing time, nulls and a late row.
ROWS = [
    ("a", "1_x", "20260301", "m", T1),
    ("a", "1_x", "20260301", "m", T1),
    ("b", "z", "20260301", "m", T2),
    ("b", "y", "20260301", "m", T2),
    ("b", None, "20260301", "m", T2),
    ("c", None, "20260301", "m", T1),
    ("c", "q", "20260301", "m", T1),
    ("d", "late", "20260301", "m", T3),
]


def base(spark):
    path = fresh_dir(spark, "packs-base")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{path}/feature_packs.parquet")
    return path


def test_latest_delivery_tie_rules(spark):
    got = {r.id: r.features_str for r in packs.latest_pack_per_key(spark, base(spark)).collect()}
    assert got == {"a": "1_x", "b": "y", "c": "q", "d": "late"}


def test_duplicate_report_counts_null_as_a_value(spark):
    got = {r.id: (r.rows, r.distinct_features) for r in packs.pack_duplicate_report(spark, base(spark)).collect()}
    assert got == {"a": (2, 1), "b": (3, 3), "c": (2, 2)}


def test_late_rows_and_hot_ids(spark):
    b = base(spark)
    late = [tuple(r) for r in packs.late_partition_rerun_list(spark, b).collect()]
    assert late == [("20260301", "m", 1, 8, T3)]
    hot = {r.id: r.rows for r in packs.hot_id_report(spark, b, threshold=0.3).collect()}
    assert hot == {"b": 3}
