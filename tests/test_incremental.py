import pytest
from pyspark.sql import functions as F

from leafline import LABEL_COLUMNS
from leafline.plans import incremental
from leafline.plans.jobs import daily_label_run
from leafline.sources.label_store import create_label_table, create_quarantine_table
from leafline.sources.tables import read_table

DAYS = ["20260303", "20260304"]


def content(spark, table, columns=LABEL_COLUMNS):
    return sorted(map(str, spark.table(table).select(*columns, "dt", "model").collect()))


@pytest.fixture()
def tables(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    names = [f"{kind}_{tmp_path.name}".replace("-", "_") for kind in ("labels", "full_labels", "bad", "full_bad")]
    for name, create in zip(names, (create_label_table, create_label_table, create_quarantine_table, create_quarantine_table)):
        create(spark, name, f"{tmp_path}/{name}")
    packs = read_table(spark, base, "feature_packs").where(F.col("dt").isin(DAYS) & F.col("model").isin("age_group", "marital_status"))
    specs = read_table(spark, base, "rule_specs").where(F.col("model").isin("age_group", "marital_status"))
    return packs, specs, read_table(spark, base, "model_catalog"), read_table(spark, base, "ensemble_nodes"), *names


def test_increments_add_up_to_a_full_run(spark, tables, tmp_path, monkeypatch):
    packs, specs, catalog, nodes, labels, full, bad, full_bad = tables
    scored = []
    label_packs = incremental.label_packs

    def counted(rows, spec, *args, **options):
        scored.append(rows.count())
        return label_packs(rows, spec, *args, **options)

    monkeypatch.setattr(incremental, "label_packs", counted)

    def run(rows, specs=specs):
        scored.clear()
        return incremental.label_increment(spark, rows, specs, catalog, nodes, labels, f"{tmp_path}/ledger", bad)

    first = packs.where((F.col("ingest_ts") < "2026-03-05") & ~((F.col("dt") == "20260304") & (F.col("model") == "age_group")))
    _, done = run(first)
    assert ("20260303", "age_group") in done and ("20260304", "age_group") not in done
    before = sum(scored)
    run(packs)
    distinct = packs.select("id", "features_str", "dt", "model").distinct().count()
    assert 0 < before < distinct and before + sum(scored) == distinct
    for day in DAYS:
        daily_label_run(spark, packs, specs, catalog, nodes, full, day, full_bad)
    assert content(spark, labels) == content(spark, full)
    assert content(spark, bad, ("id", "features_str", "reason")) == content(spark, full_bad, ("id", "features_str", "reason"))

    _, done = run(packs)
    assert (done, sum(scored)) == ([], 0)
    repeated = packs.where("dt = '20260303' AND model = 'marital_status'").limit(1)
    _, done = run(packs.unionByName(repeated))
    assert (done, sum(scored)) == ([("20260303", "marital_status")], 0)

    changed = specs.withColumn("spec", F.when(F.col("model") == "marital_status", F.concat("spec", F.lit(" "))).otherwise(F.col("spec")))
    _, done = run(packs, changed)
    assert done == [(day, "marital_status") for day in DAYS]
    assert sum(scored) == packs.where("model = 'marital_status'").select("id", "features_str", "dt").distinct().count()
    assert content(spark, labels) == content(spark, full)


def test_packed_text_is_read_once(spark, tables, tmp_path):
    packs, specs, catalog, nodes, labels, _, bad, _ = tables
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    incremental.label_increment(spark, packs.withColumn("features_str", counted("features_str")), specs, catalog, nodes, labels, f"{tmp_path}/ledger", bad)
    assert reads.value == packs.count()


def test_counting_days_takes_no_further_scan(spark, tables, tmp_path):
    packs, specs, catalog, nodes, labels, _, bad, _ = tables
    packs = packs.unionByName(packs.limit(1).withColumn("dt", F.lit(None).cast("string")))  # a row without a day has no partition
    scanned = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            scanned.add(batch.num_rows)
            yield batch

    def run():
        return incremental.label_increment(spark, packs.mapInArrow(counted, packs.schema), specs, catalog, nodes, labels, f"{tmp_path}/ledger", bad)[1]

    models = ("age_group", "marital_status")
    assert run() == [(day, model) for model in models for day in DAYS]
    assert scanned.value == len(models) * packs.count()
    assert run() == []
