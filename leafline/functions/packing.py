"""Packed feature strings: the ``_``-joined text upstream ETL delivers per user.

A packed row holds the fields of one spec schema (all after ``id``) joined by
``_`` in schema order; an empty field means null. Values are never escaped, so a
value holding ``_`` shifts later fields and the row no longer unpacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELIMITER = "_"

# A decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def split_packed(packed: Column | str) -> Column:
    """Split packed text at every ``_``, keeping trailing empty parts."""
    return F.split(F.col(packed) if isinstance(packed, str) else packed, DELIMITER, -1)


def empty_to_null(value: Column) -> Column:
    """An empty part means null; spaces and the text ``null`` stay values."""
    return F.nullif(value, F.lit(""))


def is_decimal(value: Column) -> Column:
    """True when text is a plain decimal number (no spaces, NaN or ``\\N``)."""
    return F.coalesce(value.rlike(DECIMAL_PATTERN), F.lit(False))


def unpack(
    df: DataFrame,
    fields: Sequence[str],
    packed: str = "features_str",
    keep: Sequence[str] = ("id",),
    drop_bad: bool = True,
) -> DataFrame:
    """Unpack ``packed`` into one nullable text column per field.

    Rows whose packed text is null or has another number of parts are left out
    when ``drop_bad`` (they belong in the quarantine); otherwise they are kept
    with null fields and ``_parts_ok`` false. The text is split once per row.

    Filter on ``dt``, ``model`` and other packed-table columns before
    unpacking, so that the filters reach the Parquet scan: rows are emitted
    through a generator (see :func:`leafline.operators.rows.keep_rows`), which
    later filters do not cross.
    """
    from leafline.operators.rows import keep_rows

    staged = df.select(*[F.col(c) for c in keep], split_packed(packed).alias("_parts"))
    parts = F.col("_parts")
    ok = F.coalesce(F.size(parts) == len(fields), F.lit(False))
    cols = [F.col(c) for c in keep]
    cols += [F.when(ok, empty_to_null(F.get(parts, i))).alias(name) for i, name in enumerate(fields)]
    wide = staged.select(*cols, ok.alias("_parts_ok"))
    if drop_bad:
        return keep_rows(wide, F.col("_parts_ok"), [*keep, *fields])
    return wide


def pack(columns: Sequence[Column | str]) -> Column:
    """Inverse of :func:`unpack`: join values with ``_``, null written as empty."""
    return F.concat_ws(
        DELIMITER,
        *[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns],
    )


def holds_delimiter(columns: Sequence[Column | str]) -> Column:
    """True when any value contains ``_`` and so could not be unpacked again."""
    tests = [
        F.coalesce(F.instr((F.col(c) if isinstance(c, str) else c).cast("string"), DELIMITER) > 0, F.lit(False))
        for c in columns
    ]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
