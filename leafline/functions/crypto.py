"""Column encryption of identifiers with Spark's built-in AES.

* :func:`encrypt_deterministic` uses AES in ECB mode with PKCS#7 padding, so
  equal ids give equal upper-case hex ciphertext and stay joinable across
  tables. ECB reveals repeated 16-byte blocks; use it only for short ids.
* :func:`encrypt_randomized` uses AES-GCM with a random 12-byte nonce and a
  16-byte tag: equal ids no longer give equal ciphertext.

The key is given as hex text (16, 24 or 32 bytes). A key passed as a literal
appears in the query plan text and in logs of the plan; pass it from a secret
store at run time and do not persist plans of these queries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_PATTERN = r"\A([0-9A-Fa-f]{2})*\z"


def _key(key_hex: str | Column) -> Column:
    return F.unhex(F.lit(key_hex)) if isinstance(key_hex, str) else F.unhex(key_hex)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encrypt_deterministic(text: Column | str, key_hex: str | Column) -> Column:
    """Upper-case hex of AES-ECB/PKCS#7 over the UTF-8 bytes; null gives null."""
    text = _col(text)
    return F.hex(F.aes_encrypt(F.encode(text, "UTF-8"), _key(key_hex), F.lit("ECB"), F.lit("PKCS")))


def decrypt_deterministic(cipher_hex: Column | str, key_hex: str | Column) -> Column:
    """UTF-8 text of AES-ECB decryption of hex ciphertext; null gives null.

    Text that is not hex, not a whole number of blocks or badly padded fails
    the query instead of giving null.
    """
    cipher_hex = _col(cipher_hex)
    plain = F.aes_decrypt(F.unhex(cipher_hex), _key(key_hex), F.lit("ECB"), F.lit("PKCS")).cast("string")
    bad_hex = cipher_hex.isNotNull() & ~cipher_hex.rlike(HEX_PATTERN)
    return F.when(bad_hex, F.raise_error(F.concat(F.lit("not hex ciphertext: "), cipher_hex)).cast("string")).otherwise(
        plain
    )


def encrypt_randomized(text: Column | str, key_hex: str | Column) -> Column:
    """Hex of nonce (12 bytes) + AES-GCM ciphertext + tag (16 bytes); null gives null."""
    text = _col(text)
    return F.hex(F.aes_encrypt(F.encode(text, "UTF-8"), _key(key_hex), F.lit("GCM")))


def decrypt_randomized(cipher_hex: Column | str, key_hex: str | Column) -> Column:
    """UTF-8 text of AES-GCM ciphertext made by :func:`encrypt_randomized`."""
    cipher_hex = _col(cipher_hex)
    return F.aes_decrypt(F.unhex(cipher_hex), _key(key_hex), F.lit("GCM")).cast("string")
