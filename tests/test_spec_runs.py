"""Specs with different source and sink models, failing models, and what a new spec changes."""

import json
import uuid

import pytest

from leafline.plans import jobs
from leafline.plans.spec import parse_spec
from leafline.sources.label_store import create_label_table, read_partition
from leafline.workspace import fresh_dir


def spec(source_table, sink_table, field="a", model="out", rule="a != null"):
    left = {"rule": f"GeneralRule, {field}, 0.9"}
    text = {"schema": "id,a,b", "source": f"{source_table}, src", "sink": f"{sink_table}, {model}", "rules": {"rule": rule, "left": left}}
    return json.dumps(text)


@pytest.fixture()
def tables(spark):
    name = f"packs_{uuid.uuid4().hex[:8]}"
    rows = [("1", "x_y", "20260301", "src"), ("2", "_y", "20260301", "src"), ("3", "p_q", "20260301", "out"), ("1", "x_y", "20260301", "src")]
    spark.createDataFrame(rows, "id string, features_str string, dt string, model string").write.saveAsTable(name)
    labels = f"labels_{uuid.uuid4().hex[:8]}"
    create_label_table(spark, labels, fresh_dir(spark, "labels"))
    return name, labels


def test_a_spec_runs_from_its_own_text(spark, tables):
    packs, labels = tables
    jobs.run_spec(spark, parse_spec("s", spec(packs, labels)), None, "20260301", partitions=3)
    got = [(r.id, r.featureValue) for r in read_partition(spark, labels, "20260301", "out").collect()]
    assert got == [("1", "x"), ("1", "x")]


def test_differences_of_two_specs(spark, tables):
    packs = spark.table(tables[0])
    old, new = parse_spec("old", spec("t", "l")), parse_spec("new", spec("t", "l", field="b", rule="b != null"))
    diff = lambda a, b: sorted((r.id, r.change, r.old_value, r.new_value) for r in jobs.spec_differences(packs, a, b, None, "20260301").collect())
    assert diff(old, old) == []
    assert diff(old, new) == [("1", "changed", "x", "y"), ("1", "changed", "x", "y"), ("2", "gained", None, "y")]
    assert diff(new, old)[2] == ("2", "lost", "y", None)


def test_one_failing_model_does_not_stop_the_others(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    ran, run = [], lambda s, spec, *rest: ran.append(spec.model) or (_ for _ in ()).throw(ValueError("broken model")) if spec.model == "age_group" else ran.append(spec.model)
    monkeypatch.setattr(jobs, "run_label_job", run)
    with pytest.raises(jobs.DailyRunError, match="age_group.*broken model"):
        jobs.daily_label_run(spark, read("feature_packs"), read("rule_specs"), read("model_catalog"), read("ensemble_nodes"), "none", "20260301")
    assert len(ran) == 4
    skipped = jobs.daily_label_run(spark, read("feature_packs"), read("rule_specs"), read("model_catalog"), read("ensemble_nodes"), "none", "20260301",
                                   models=["risk_score"])
    assert any("age_group_draft" in p for p in skipped["age_group"])


def test_impact_matches_the_records_of_both_specs(spark, data_dir):
    from collections import Counter

    from leafline.plans.catalog import load_spec
    from leafline.plans.labeling import ModelStore

    base = f"{data_dir}/sf0.01"
    read = lambda name: spark.read.parquet(f"{base}/{name}.parquet")
    store = ModelStore(spark, read("model_catalog"), read("ensemble_nodes"))
    old, new = load_spec(read("rule_specs"), "age_group_v3", store.catalog), load_spec(read("candidate_specs"), "age_group_v4", store.catalog)
    records = [Counter(map(tuple, jobs.day_records(read("feature_packs"), s, store, "20260306").collect())) for s in (old, new)]
    rows = jobs.spec_diff_impact(spark, base).collect()
    lost = Counter((r.id, r.old_value, r.old_confidence, r.old_source) for r in rows if r.change != "gained")
    gained = Counter((r.id, r.new_value, r.new_confidence, r.new_source) for r in rows if r.change != "lost")
    assert rows and records[0] - lost + gained == records[1]
