import pytest
from pyspark.sql import functions as F

from leafline.functions.crypto import (
    decrypt_deterministic,
    decrypt_randomized,
    encrypt_deterministic,
    encrypt_randomized,
)

KEY = "000102030405060708090a0b0c0d0e0f"


def test_known_answer(spark):
    # FIPS-197 appendix C.1: AES-128 of 00112233...eeff under key 0001...0f.
    df = spark.createDataFrame([("00112233445566778899aabbccddeeff",)], "h string")
    cipher = df.select(F.hex(F.aes_encrypt(F.unhex("h"), F.unhex(F.lit(KEY)), F.lit("ECB"), F.lit("PKCS")))).first()[0]
    assert cipher.startswith("69C4E0D86A7B0430D8CDB78070B4C55A")


def test_round_trip_and_determinism(spark):
    # Ids made up for the test.
    texts = ["10000000155458", "", "0", "ünïcødé 助手", None, "10000000155458"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", encrypt_deterministic("t", KEY).alias("c")).select(
        "t", "c", decrypt_deterministic("c", KEY).alias("back")
    ).collect()
    assert [r.back for r in rows] == texts
    assert rows[0].c == rows[5].c and rows[0].c == rows[0].c.upper()
    assert rows[4].c is None
    assert len(rows[1].c) == 32


def test_bad_ciphertext_fails(spark):
    for bad in ["zz", "ABC", "00112233445566778899AABBCCDDEEFF"]:
        df = spark.createDataFrame([(bad,)], "c string")
        with pytest.raises(Exception):
            df.select(decrypt_deterministic("c", KEY)).collect()


def test_randomized_mode(spark):
    df = spark.createDataFrame([("same",), ("same",), ("",), (None,)], "t string")
    rows = df.select("t", encrypt_randomized("t", KEY).alias("c")).select(
        "t", "c", decrypt_randomized("c", KEY).alias("back")
    ).collect()
    assert rows[0].c != rows[1].c
    assert [r.back for r in rows] == ["same", "same", "", None]
    assert len(rows[0].c) == 2 * (28 + 4)


def test_label_ids_round_trip(spark, data_dir):
    import os

    from leafline.operators.labels import decrypt_label_ids, encrypt_ids_gcm, encrypt_label_ids

    base = os.path.join(data_dir, "odd")
    ids = sorted((r.id for r in spark.read.parquet(f"{base}/label_store.parquet").collect()), key=repr)
    assert sorted((r.id_plain for r in decrypt_label_ids(spark, base).collect()), key=repr) == ids
    ciphers = [r.id_cipher for r in encrypt_label_ids(spark, base).collect()]
    assert all(c is None or (c == c.upper() and len(c) % 32 == 0) for c in ciphers)
    gcm = encrypt_ids_gcm(spark, base).select(
        "id_cipher", decrypt_randomized("id_cipher", KEY).alias("back")
    ).collect()
    assert sorted((r.back for r in gcm), key=repr) == ids
    assert len({r.id_cipher for r in gcm if r.id_cipher is not None}) == sum(r.id_cipher is not None for r in gcm)


def test_sql_id_codec(spark):
    from leafline.operators.apps import register_label_functions

    register_label_functions(spark, KEY)
    row = spark.sql("SELECT id_codec('abc', 'encode') AS c, id_codec(id_codec('abc', 'encode'), 'decode') AS p").first()
    assert row.p == "abc" and row.c == row.c.upper()
    with pytest.raises(Exception):
        spark.sql("SELECT id_codec('abc', 'other')").collect()
    with pytest.raises(Exception):
        spark.sql("SELECT id_codec('zz', 'decode')").collect()
