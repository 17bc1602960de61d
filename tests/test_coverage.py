import os

from pyspark.sql import functions as F

from leafline.operators.coverage import label_coverage


def test_outcomes_cover_every_packed_row(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    cov = label_coverage(spark, base)
    sums = {(r.dt, r.model): r.s for r in cov.groupBy("dt", "model").agg(F.sum("share").alias("s")).collect()}
    assert sums and all(abs(v - 1.0) < 1e-9 for v in sums.values())
    packs = spark.read.parquet(f"{base}/feature_packs.parquet")
    assert cov.agg(F.sum("rows")).first()[0] == packs.count()


def test_model_leaf_drift_counts_the_model_records(spark, data_dir):
    from leafline.operators.coverage import model_leaf_drift

    base = os.path.join(data_dir, "sf0.001")
    drift = model_leaf_drift(spark, base)
    per_day = {r.dt: r.n for r in drift.groupBy("dt").agg(F.sum("rows").alias("n")).collect()}
    cov = label_coverage(spark, base).where("model = 'age_group' AND outcome = 'model'")
    assert per_day == {r.dt: r.rows for r in cov.collect()}
    shares = drift.groupBy("dt").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in shares)
    assert all(1 / 9 <= r.mean_confidence <= 1 for r in drift.collect())
