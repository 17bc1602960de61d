import json

import pytest

from leafline.plans.spec import FieldLeaf, ModelLeaf, SpecError, leaves, parse_leaf, parse_spec, validate_spec

CATALOG = {"age_applist_v3": "xgboost", "risk_lr_v7": "pmml"}


def test_leaf_forms():
    assert parse_leaf(" GeneralRule , jr_age , 0.99 ") == FieldLeaf("jr_age", 0.99)
    assert parse_leaf("ModelRule, xgboost, vector, age_applist_v3") == ModelLeaf("xgboost", "age_applist_v3", "vector")
    assert parse_leaf("modelrule, PMML, risk_lr_v7") == ModelLeaf("pmml", "risk_lr_v7")
    for bad in ["TagRule, a, 1", "GeneralRule, a, high", "GeneralRule, a, nan", "GeneralRule, a, inf", "GeneralRule, a, 1_0", "ModelRule, Forest, m", "GeneralRule, a"]:
        with pytest.raises(ValueError):
            parse_leaf(bad)


def test_a_draft_spec_is_rejected_with_every_reason():
    # A shortened copy of the stored draft, with its mistakes.
    draft = json.dumps({
        "schema": "id, jr_age, xinan_age",
        "source": "feature_packs, age_group",
        "sink": "label_store, age_group",
        "rules": {
            "rule": "jr_age == null",
            "left": {"rule": "GeneralRule, jr_age, 1.2"},
            "right": {"rule": "TagRule, xinan_age, 0.9", "left": {"rule": "GeneralRule, xinan_age_v2, 0.99"}},
        },
    })
    problems = validate_spec("draft", draft, CATALOG)
    text = " ".join(problems)
    assert "null" in text and "xinan_age_v2" in text and "TagRule" in text
    assert not any("1.2" in p for p in problems)
    with pytest.raises(SpecError):
        parse_spec("draft", draft, CATALOG)


def test_shape_problems():
    assert validate_spec("x", "not json")
    assert validate_spec("x", json.dumps({"schema": "id", "source": "a", "sink": "b"}))
    spec = json.dumps({"schema": "user, a", "source": "t, m", "sink": "t, m", "rules": {"rule": "GeneralRule, a, 1"}})
    assert any("first field" in p for p in validate_spec("x", spec))


def test_model_kind_must_match_the_catalog():
    spec = json.dumps({"schema": "id, v", "source": "t, m", "sink": "t, m",
                       "rules": {"rule": "ModelRule, PMML, age_applist_v3"}})
    assert any("xgboost" in p for p in validate_spec("x", spec, CATALOG))
    spec2 = spec.replace("age_applist_v3", "nowhere")
    assert any("catalog" in p for p in validate_spec("x", spec2, CATALOG))


def test_parentheses_are_rejected():
    spec = json.dumps({"schema": "id, a, b", "source": "t, m", "sink": "t, m",
                       "rules": {"rule": "(a != null) && b != null", "left": {"rule": "GeneralRule, a, 1"}}})
    assert any("parentheses" in p for p in validate_spec("x", spec))
    assert validate_spec("x", spec.replace("(", "").replace(")", "")) == []


def test_missing_and_null_children_drop():
    spec = json.dumps({"schema": "id, a", "source": "t, m", "sink": "t, m",
                       "rules": {"rule": "a != null", "left": {"rule": "GeneralRule, a, 1"}, "right": None}})
    s = parse_spec("x", spec, CATALOG)
    assert leaves(s.rules) == [FieldLeaf("a", 1.0), None]


def test_stored_specs(spark, data_dir):
    import os

    from leafline.plans.catalog import current_specs, load_catalog, spec_validation

    base = os.path.join(data_dir, "sf0.01")
    report = {r.spec_name: (r.is_valid, r.problems) for r in spec_validation(spark, base).collect()}
    valid = {name for name, (ok, _) in report.items() if ok}
    assert {"age_group_v3", "marital_status_v2", "income_level_v1", "risk_score_v7"} <= valid
    assert all(not problems for ok, problems in report.values() if ok)
    invalid = {name: problems for name, (ok, problems) in report.items() if not ok}
    assert invalid and all(len(p) >= 1 for p in invalid.values())
    catalog = load_catalog(spark.read.parquet(f"{base}/model_catalog.parquet"))
    chosen, _ = current_specs(spark.read.parquet(f"{base}/rule_specs.parquet"), catalog)
    assert chosen["age_group"].name == "age_group_v3"
