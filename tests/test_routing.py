import itertools
import json
from collections import Counter


from leafline.operators.routing import assign_leaves, branch_split, tree_label
from leafline.plans.spec import Branch, FieldLeaf, parse_spec

# The age spec's tree in the spec format (conditions as text).
AGE_SPEC = json.dumps({
    "schema": "id, jr_age, xinan_age, jl_age, umc_age, yc_age, vector",
    "source": "feature_packs, age_group",
    "sink": "label_store, age_group",
    "rules": {
        "rule": "jr_age != null",
        "left": {"rule": "GeneralRule, jr_age, 1.0"},
        "right": {
            "rule": "xinan_age != null",
            "left": {"rule": "GeneralRule, xinan_age, 0.9962"},
            "right": {
                "rule": "jl_age != null || umc_age != null || yc_age != null",
                "left": {
                    "rule": "jl_age == umc_age || jl_age == yc_age || umc_age == yc_age",
                    "left": {
                        "rule": "jl_age == umc_age || jl_age == yc_age",
                        "left": {"rule": "GeneralRule, jl_age, 0.9917"},
                        "right": {"rule": "GeneralRule, umc_age, 0.9917"},
                    },
                    "right": {
                        "rule": "jl_age != null",
                        "left": {"rule": "GeneralRule, jl_age, 0.9841"},
                        "right": {
                            "rule": "umc_age != null",
                            "left": {"rule": "GeneralRule, umc_age, 0.9733"},
                            "right": {"rule": "GeneralRule, yc_age, 0.9188"},
                        },
                    },
                },
                "right": {"rule": "vector != null", "left": {"rule": "ModelRule, XGBoost, vector, age_applist_v3"}},
            },
        },
    },
})

FIELDS = ["jr_age", "xinan_age", "jl_age", "umc_age", "yc_age"]


def flat_leaf(r):
    """The tree in flat first-match form, written independently."""
    jr, xi, jl, um, yc, vec = r
    eq = lambda a, b: a is not None and b is not None and a == b
    if jr is not None:
        return 1
    if xi is not None:
        return 2
    if eq(jl, um) or eq(jl, yc):
        return 3
    if eq(um, yc):
        return 4
    if jl is not None:
        return 5
    if um is not None:
        return 6
    if yc is not None:
        return 7
    if vec is not None:
        return 8
    return 9


def grid():
    vals = [None, "1", "2", "3"]
    return [(str(i), *combo, vec) for i, (combo, vec) in
            enumerate(itertools.product(itertools.product(vals, repeat=5), [None, "[[-1,3]]"]))]


def test_grid_routing(spark):
    spec = parse_spec("age", AGE_SPEC)
    rows = grid()
    df = spark.createDataFrame(rows, "id string, " + ", ".join(f"{f} string" for f in FIELDS) + ", vector string")
    got = {r.id: r.leaf for r in assign_leaves(df, spec.rules, keep=["id"]).collect()}
    assert got == {r[0]: flat_leaf(r[1:]) for r in rows}
    counts = Counter(got.values())
    assert [counts[k] for k in range(1, 10)] == [1536, 384, 42, 18, 42, 18, 6, 1, 1]


def test_repeated_rows_give_repeated_records(spark):
    df = spark.createDataFrame([("u", "3", None), ("u", "3", None)], "id string, a string, b string")
    out = tree_label(df, Branch("a != null", FieldLeaf("a", 1.0), FieldLeaf("b", 0.5))).collect()
    assert [tuple(r) for r in out] == [("u", "3", 1.0, "a")] * 2


def test_null_field_is_still_emitted(spark):
    df = spark.createDataFrame([("u", None, None)], "id string, a string, b string")
    out = tree_label(df, Branch("a != null", FieldLeaf("a", 1.0), FieldLeaf("b", 0.5))).collect()
    assert [tuple(r) for r in out] == [("u", None, 0.5, "b")]


def test_branch_split_covers_the_input(spark):
    df = spark.createDataFrame([("1", "x", "x"), ("2", None, None), ("3", "x", None), ("4", "x", "X")], "id string, a string, b string")
    left, right = branch_split(df, "a == b")
    assert sorted(r.id for r in left.collect()) == ["1"]
    assert sorted(r.id for r in right.collect()) == ["2", "3", "4"]


def test_deep_right_chains_do_not_nest(spark):
    tree = FieldLeaf("a", 0.1)
    for i in range(300):
        tree = Branch(f"a == b", FieldLeaf("b", 0.5), tree) if i % 2 else Branch("b != null", FieldLeaf("b", 0.9), tree)
    df = spark.createDataFrame([("1", "x", None), ("2", "x", "x")], "id string, a string, b string")
    assert len(tree_label(df, tree).collect()) == 2


def test_a_thousand_arm_chain(spark):
    tree = None
    for i in range(1000):
        tree = Branch(f"a == b || b != null", FieldLeaf("b", i / 1000), tree) if i % 2 else Branch("a != null", FieldLeaf("a", 0.5), tree)
    df = spark.createDataFrame([("1", "x", None), ("2", None, "y"), ("3", None, None)], "id string, a string, b string")
    assert sorted(r.id for r in tree_label(df, tree).collect()) == ["1", "2"]


def test_partition_scan_prunes_partitions(spark):
    from leafline.sources.tables import scan_partition
    from leafline.workspace import fresh_dir

    path = fresh_dir(spark, "packs")
    rows = [(f"u{i}", "1_2", f"2026030{i % 3 + 1}", m) for i in range(12) for m in ("age_group", "marital_status")]
    spark.createDataFrame(rows, "id string, features_str string, dt string, model string").write.partitionBy(
        "dt", "model").parquet(path)
    df = scan_partition(spark.read.parquet(path), "20260302", "marital_status")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "20260302" in plan.split("PartitionFilters")[1]
    assert df.columns == ["id", "features_str"] and df.count() == 4
