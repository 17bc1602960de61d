import uuid

from leafline.sources.label_store import create_label_table, overwrite_partition, read_partition
from leafline.workspace import fresh_dir

SCHEMA = "id string, featureValue string, confidenceScore double, source string"


def make_table(spark):
    name = f"labels_{uuid.uuid4().hex[:8]}"
    create_label_table(spark, name, fresh_dir(spark, "labels"))
    for dt, model, n in [("20260301", "a", 2), ("20260301", "b", 1), ("20260302", "a", 3)]:
        rows = spark.createDataFrame([(f"{dt}{model}{i}", "1", 0.5, "s") for i in range(n)], SCHEMA)
        overwrite_partition(spark, rows, name, dt, model)
    return name


def counts(spark, name):
    return {(r.dt, r.model): r["count"] for r in spark.table(name).groupBy("dt", "model").count().collect()}


def test_overwrite_replaces_one_partition(spark):
    name = make_table(spark)
    new = spark.createDataFrame([("x", "2", 0.9, "t")] * 5, SCHEMA)
    overwrite_partition(spark, new, name, "20260301", "a")
    assert counts(spark, name) == {("20260301", "a"): 5, ("20260301", "b"): 1, ("20260302", "a"): 3}
    overwrite_partition(spark, new, name, "20260301", "a")
    assert counts(spark, name)[("20260301", "a")] == 5


def test_empty_result_empties_only_that_partition(spark):
    name = make_table(spark)
    overwrite_partition(spark, spark.createDataFrame([], SCHEMA), name, "20260302", "a")
    assert counts(spark, name) == {("20260301", "a"): 2, ("20260301", "b"): 1}
    assert read_partition(spark, name, "20260302", "a").count() == 0


def test_columns_match_by_name(spark):
    name = make_table(spark)
    rows = spark.createDataFrame([(0.25, "src", "v", "id9")], "confidenceScore double, source string, featureValue string, id string")
    overwrite_partition(spark, rows, name, "20260303", "c")
    r = read_partition(spark, name, "20260303", "c").first()
    assert (r.id, r.featureValue, r.confidenceScore, r.source) == ("id9", "v", 0.25, "src")
