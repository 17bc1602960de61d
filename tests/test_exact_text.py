"""Texts that are almost valid: anything after the value makes them invalid."""

import pytest

from leafline.functions.crypto import decrypt_deterministic
from leafline.functions.packing import is_decimal
from leafline.functions.vectors import decode_dense, decode_sparse

KEY = "000102030405060708090a0b0c0d0e0f"


def test_vectors_must_be_one_json_array(spark):
    # Made-up malformed vector texts.
    sparse = {"[[-1,4],[1,2]]": [0.0, 2.0, 0.0, 0.0], " [[-1, 2], [0, 1e0]]\n": [1.0, 0.0], "[[-1,4],[1,2]]]": None, "[[-1,4]] [3]": None,
              "[[-1,4]]}": None, '[[-1,"4"]]': None, "[[-1,4],[1]]": None, "": None, "[[-1,2],[0,1]],": None}
    dense = {"[1,2]": [1.0, 2.0], "[1,2]\n": [1.0, 2.0], "[1,2] [3]": None, "[1,2]]": None, "[1,NaN]": None, "[1,2,3]": None, "x": None}
    rows = spark.createDataFrame([(t,) for t in sparse], "t string")
    assert {r.t: r.v for r in rows.select("t", decode_sparse("t").alias("v")).collect()} == sparse
    rows = spark.createDataFrame([(t,) for t in dense], "t string")
    assert {r.t: r.v for r in rows.select("t", decode_dense("t", 2).alias("v")).collect()} == dense


def test_numbers_and_ciphertext_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("3", True), ("3\n", False), ("3.", False), (".5", False), ("-1.5e3", True), (" 3", False)], "t string, ok boolean")
    assert all(r.ok == r.got for r in rows.select("ok", is_decimal(rows.t).alias("got")).collect())
    with pytest.raises(Exception, match="not hex"):
        spark.createDataFrame([("AB\n",)], "t string").select(decrypt_deterministic("t", KEY)).collect()
