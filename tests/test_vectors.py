import json
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.functions.vectors import (
    decode_dense,
    decode_sparse,
    dense_is_valid,
    encode_sparse,
    multi_hot_array,
    multi_hot_text,
    sparse_is_valid,
    vocabulary_slots,
    with_sparse_vector,
)


def py_sparse(text):
    """Plain Python reading of sparse vector text: dense list, or None when invalid."""
    if text is None:
        return None
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    num = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    if not isinstance(doc, list) or not doc:
        return None
    pairs = [p for p in doc if isinstance(p, list) and len(p) == 2 and all(num(x) for x in p)]
    if len(pairs) != len(doc):
        return None
    size = doc[0][1]
    if math.isnan(size) or size < 0 or size != math.floor(size):
        return None
    out = [0.0] * int(size)
    for i, v in doc[1:]:
        k = int(i)
        if not (i > -1 and 0 <= k < size):
            return None
        out[k] = float(v)
    return out


# Vector texts made up for the test, many of them deliberately malformed.
CASES = [
    "[[-1,4],[1,1],[1,7],[3.9,2]]",
    "[[-1,3]]",
    "[[-1,0]]",
    "[[-1,3],[3,1]]",
    "[]",
    "oops",
    "[[-1.0,205.0],[12.0,1.0]",
    "[[-1,3],[1]]",
    "[[-1,3],null]",
    "[[-1,2.5]]",
    "[[-1,-2]]",
    "[[-1,3],[-0.5,9]]",
    "[[-1,3],[-1,9]]",
    '[[-1,3],["1",1]]',
    "[[-1,5],[4,2],[0,1],[4,3]]",
    "[[-1,0],[-0.5,1]]",
    "[[-1,1],[-0.5,1]]",
    "[[-1,2],[1.99,4]]",
    "[[-1,2],[2,4]]",
    None,
]


def test_sparse_vectors_against_python(spark):
    df = spark.createDataFrame([(t,) for t in CASES], "t string")
    got = df.select("t", sparse_is_valid("t").alias("ok"), decode_sparse("t").alias("d")).collect()
    for r in got:
        expect = py_sparse(r.t)
        assert r.ok == (expect is not None), r.t
        assert r.d == expect, r.t


def test_sparse_examples(spark):
    df = spark.createDataFrame([("[[-1,4],[1,1],[1,7],[3.9,2]]",), ("[[-1,3]]",), ("[[-1,0]]",)], "t string")
    assert [r[0] for r in df.select(decode_sparse("t")).collect()] == [[0.0, 7.0, 0.0, 2.0], [0.0, 0.0, 0.0], []]


def test_arrow_expansion_matches_the_expression(spark):
    rnd = random.Random(7)
    texts = []
    for _ in range(300):
        size = rnd.randint(0, 30)
        pairs = [[-1.0, float(size)]] + [[rnd.randint(0, max(size - 1, 0)) + rnd.random() * 0.9, rnd.choice([0.0, 1.0, 2.5])]
                                         for _ in range(rnd.randint(0, 8) if size else 0)]
        texts.append(json.dumps(pairs))
    texts += CASES
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    via_arrow = with_sparse_vector(df, "t").select("t", "vector_ok", "dense")
    via_expr = df.select("t", sparse_is_valid("t").alias("vector_ok"), decode_sparse("t").alias("dense"))
    assert sorted(map(tuple, via_arrow.collect()), key=str) == sorted(map(tuple, via_expr.collect()), key=str)


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(st.lists(st.sampled_from([0.0, 0.0, 1.0, -2.5, 3.25]), max_size=12), min_size=1, max_size=6))
def test_encode_then_decode_round_trip(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, d array<double>")
    enc = df.select("i", "d", encode_sparse("d").alias("s"))
    for r in enc.select("i", "d", "s", decode_sparse("s").alias("back")).collect():
        assert r.back == r.d
        assert all(p[1] != 0 for p in json.loads(r.s)[1:])


def test_dense_vectors(spark):
    texts = ["[1,2,3]", "[1,2]", "[1,null,3]", "[1,\"2\",3]", "[1,2,3", "[1e1,-2.5,0]", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(dense_is_valid("t", 3), decode_dense("t", 3)).collect()]
    assert got == [
        (True, [1.0, 2.0, 3.0]),
        (False, None),
        (False, None),
        (False, None),
        (False, None),
        (True, [10.0, -2.5, 0.0]),
        (False, None),
    ]


def test_multi_hot_text(spark):
    vocab = vocabulary_slots(["1", "2", "3", "4", "5", "6"])
    df = spark.createDataFrame([("1|6",), ("",), (None,), ("9|x",), ("6|6|1||",)], "t string")
    got = [r[0] for r in df.select(multi_hot_text("t", vocab, "|")).collect()]
    assert got == [[1.0, 0, 0, 0, 0, 1.0], None, None, [0.0] * 6, [1.0, 0, 0, 0, 0, 1.0]]


def test_multi_hot_repeated_vocabulary_entries_keep_their_first_slot(spark):
    vocab = vocabulary_slots(["b", "a", "b", ""])
    df = spark.createDataFrame([("a|a",), ("b",)], "t string")
    got = [r[0] for r in df.select(multi_hot_text("t", vocab, "|")).collect()]
    assert got == [[0.0, 1.0, 0.0], [1.0, 0.0, 0.0]]


def test_multi_hot_array_null_and_empty(spark):
    vocab = vocabulary_slots(["x", "y"])
    df = spark.createDataFrame([(None,), ([],), (["y", "", "Y"],)], "a array<string>")
    assert [r[0] for r in df.select(multi_hot_array("a", vocab)).collect()] == [None, [0.0, 0.0], [0.0, 1.0]]


def test_multi_hot_exact_tokens(spark):
    # A no-break space and upper case make different tokens.
    vocab = vocabulary_slots([" app", "app", "ñ助"])
    df = spark.createDataFrame([("app|APP",), (" app|ñ助",)], "t string")
    got = [r[0] for r in df.select(multi_hot_text("t", vocab, "|")).collect()]
    assert got == [[0.0, 1.0, 0.0], [1.0, 0.0, 1.0]]


def test_pack_vectors_against_python(spark, data_dir):
    import os

    from leafline.operators.packs import decode_pack_vectors

    base = os.path.join(data_dir, "odd")
    packs = spark.read.parquet(f"{base}/feature_packs.parquet").where("model = 'age_group'").collect()
    want = []
    for r in packs:
        if r.features_str is None or len(r.features_str.split("_")) != 6:
            continue
        vec = r.features_str.split("_")[5] or None
        if vec is None:
            continue
        dense = py_sparse(vec)
        want.append((r.id, r.dt, dense is not None, dense))
    got = [tuple(r) for r in decode_pack_vectors(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_huge_declared_sizes_leave_other_rows_alone(spark):
    from leafline.functions.arrow_vectors import MAX_SLOTS
    from leafline.functions.vectors import with_sparse_vector

    wide = 5_000_000
    texts = {1: "[[-1,4],[1,1],[1,7],[3.9,2]]", 2: "[[-1,3000000000],[2999999999,5]]", 3: "[[-1,1e15],[1e14,5],[0,1]]", 4: "[[-1,2],[0,3]]",
             5: f"[[-1,{MAX_SLOTS + 1}]]", 10: "[[-1,0]]", **{k: f"[[-1,{wide}],[{wide - k},{k}]]" for k in range(6, 10)}}
    rows = spark.createDataFrame(list(texts.items()), "k int, vector string").coalesce(1)
    found = with_sparse_vector(rows, "vector").selectExpr("k", "vector_ok", "size(dense) n", "array_max(dense) top", "slice(dense, 1, 4) head",
                                                          "try_element_at(dense, -k) last").collect()
    got = {r.k: r for r in found}
    assert all(r.vector_ok for r in found)
    assert got[1].head == [0, 7, 0, 2] and got[4].head == [3, 0] and got[10].head == []
    assert all(got[k].head is None for k in (2, 3, 5))
    assert all((got[k].n, got[k].top, got[k].last) == (wide, k, k) for k in range(6, 10))
