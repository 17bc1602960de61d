from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leafline.functions.packing import holds_delimiter, is_decimal, pack, unpack


def test_unpack_keeps_trailing_empty_fields(spark):
    # Packed rows made up for the test.
    df = spark.createDataFrame([("u1", "a__c_"), ("u2", "a_b"), ("u3", None), ("u4", " 3.0_null__x")], "id string, features_str string")
    rows = {r.id: tuple(r)[1:] for r in unpack(df, ["w", "x", "y", "z"]).collect()}
    assert rows == {"u1": ("a", None, "c", None), "u4": (" 3.0", "null", None, "x")}


def test_unpack_can_flag_instead_of_drop(spark):
    df = spark.createDataFrame([("u1", "a_b"), ("u2", None), ("u3", "a_b_c")], "id string, features_str string")
    ok = {r.id: r._parts_ok for r in unpack(df, ["x", "y"], drop_bad=False).collect()}
    assert ok == {"u1": True, "u2": False, "u3": False}


def test_decimal_text(spark):
    texts = ["3", "-3.25", "+1e5", "2.0E-3", "", " 3", "NaN", "\\N", "3.", ".5", "1_2", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_decimal(F.col("t"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False, False]


values = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="_", blacklist_categories=("Cs",)), max_size=6))


@settings(max_examples=25, deadline=None)
@given(rows=st.lists(st.tuples(values, values, values), min_size=1, max_size=8))
def test_pack_then_unpack_round_trip(spark, rows):
    df = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "id string, a string, b string, c string")
    packed = df.select("id", pack(["a", "b", "c"]).alias("features_str"))
    back = {r.id: tuple(r)[1:] for r in unpack(packed, ["a", "b", "c"]).collect()}
    expect = {str(i): tuple(None if v in (None, "") else v for v in r) for i, r in enumerate(rows)}
    assert back == expect


def test_values_holding_the_delimiter_are_detected(spark):
    df = spark.createDataFrame([("a_b", "c"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(holds_delimiter(["x", "y"])).collect()] == [True, False]


def test_packed_age_sources_unpack_to_the_sources(spark, data_dir):
    import os

    from leafline.operators.packs import pack_age_sources

    base = os.path.join(data_dir, "odd")
    fields = ["jr_age", "xinan_age", "jl_age", "umc_age", "yc_age", "vector"]
    src = spark.read.parquet(f"{base}/age_sources.parquet").collect()
    want = sorted(
        ((str(r.userid), *[None if getattr(r, f) in (None, "") else getattr(r, f) for f in fields]) for r in src
         if not any(getattr(r, f) is not None and "_" in getattr(r, f) for f in fields)),
        key=repr,
    )
    back = unpack(pack_age_sources(spark, base), fields)
    assert sorted(map(tuple, back.collect()), key=repr) == want
