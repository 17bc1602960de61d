import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leafline.functions.conditions import ConditionError, check_condition, condition, parse_condition
from leafline.operators.routing import leaf_number
from leafline.plans.spec import Branch, FieldLeaf, leaves

VALUES = [None, "1", "2"]


def _eval(spark, rows, text, schema="a string, b string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(condition(text, {f.name: f.dataType for f in df.schema})).collect()]


def test_equality_is_false_when_either_side_is_missing(spark):
    rows = [(None, None), ("1", None), ("1", "1.0"), ("1", "1")]
    assert _eval(spark, rows, "a == b") == [False, False, False, True]


def test_presence_and_null_comparison(spark):
    rows = [(None, None), ("null", None), (" ", "x")]
    assert _eval(spark, rows, "a != null") == [False, True, True]
    assert _eval(spark, rows, "a == null") == [False, False, False]


def test_inequality_of_missing_values(spark):
    rows = [(None, None), ("1", None), ("1", "2"), ("1", "1")]
    assert _eval(spark, rows, "a != b") == [False, True, True, False]


def test_or_and_precedence(spark):
    rows = [("1", None), (None, "2"), (None, None)]
    assert _eval(spark, rows, "a != null || b != null && a != null") == [True, False, False]
    assert _eval(spark, rows, "(a != null || b != null) && a != null") == [True, False, False]
    assert _eval(spark, rows, "!(a != null)") == [False, True, True]


def test_text_never_equals_a_number(spark):
    assert _eval(spark, [("1", None)], "a == 1") == [False]


def test_numeric_comparisons_with_missing_values(spark):
    rows = [(0.1, 2.0), (None, 3.0), (0.2, None), (0.01, 5.0)]
    got = _eval(spark, rows, "a > 0.05 && b >= 2", "a double, b double")
    assert got == [True, False, False, False]


def test_unreadable_condition_is_rejected():
    with pytest.raises(ConditionError):
        parse_condition("TagRule, xinan_age, 0.9")
    with pytest.raises(ConditionError):
        parse_condition("a == ")


def test_spec_condition_checks():
    assert check_condition(parse_condition("a != null || a == b"), {"a", "b"}) == []
    assert any("null" in p for p in check_condition(parse_condition("a == null"), {"a"}))
    assert any("not in the schema" in p for p in check_condition(parse_condition("c != null"), {"a"}))
    assert any("unsupported" in p for p in check_condition(parse_condition("a > b"), {"a", "b"}))


conds = st.sampled_from(["a != null", "b != null", "c != null", "a == b", "a == c", "b == c", "a == b || b == c"])


def trees(depth):
    leaf = st.builds(lambda f: FieldLeaf(f, 0.5), st.sampled_from("abc")) | st.none()
    if depth == 0:
        return leaf
    return leaf | st.builds(Branch, conds, trees(depth - 1), trees(depth - 1))


def py_truth(text, row):
    a, b, c = row
    env = {"a": a, "b": b, "c": c}
    out = False
    for part in text.split("||"):
        part = part.strip()
        if part.endswith("!= null"):
            v = env[part.split()[0]] is not None
        else:
            x, y = [env[t.strip()] for t in part.split("==")]
            v = x is not None and y is not None and x == y
        out = out or v
    return out


def py_leaf(node, row):
    """Leaf number by walking the tree in Python, numbering leaves in pre-order."""
    numbered = leaves(node)
    target = node
    path = []
    while isinstance(target, Branch):
        go_left = py_truth(target.condition, row)
        path.append(go_left)
        target = target.left if go_left else target.right
    # find the index of the reached leaf by walking pre-order positions
    def walk(n, steps):
        if not isinstance(n, Branch):
            return 0
        left_size = len(leaves(n.left))
        if steps[0]:
            return walk(n.left, steps[1:])
        return left_size + walk(n.right, steps[1:])

    k = walk(node, path) + 1
    assert 1 <= k <= len(numbered)
    return k


@settings(max_examples=30, deadline=None)
@given(tree=trees(3))
def test_random_trees_match_a_python_walk(spark, tree):
    rows = [(a, b, c) for a in VALUES for b in VALUES for c in VALUES]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    types = {f.name: f.dataType for f in df.schema}
    got = [r[0] for r in df.select(leaf_number(tree, types)).collect()]
    assert got == [py_leaf(tree, r) for r in rows]


@settings(max_examples=15, deadline=None)
@given(tree=trees(3))
def test_records_plus_dropped_rows_equal_the_input(spark, tree):
    from leafline.operators.routing import assign_leaves, tree_label

    rows = [(str(i), a, b, c) for i, (a, b, c) in enumerate((a, b, c) for a in VALUES for b in VALUES for c in VALUES)]
    df = spark.createDataFrame(rows, "id string, a string, b string, c string")
    dropping = [k for k, lf in enumerate(leaves(tree), start=1) if lf is None]
    dropped = assign_leaves(df, tree, keep=["id"]).where(F.col("leaf").isin(dropping)).count()
    assert tree_label(df, tree).count() + dropped == len(rows)
