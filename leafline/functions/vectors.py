"""Feature vectors as text and arrays, built from Spark's array and JSON functions.

Three encodings travel through the labelling tables:

* **Multi-hot** vectors record which vocabulary tokens a delimited list holds.
* **Sparse text** ``[[ignored, size], [index, value], ...]`` keeps wide vectors
  small. Slot ``i`` takes the value of the last pair whose index truncates to
  ``i``; other slots are 0.0.
* **Dense text** is a plain JSON array of numbers.

Everything here is a Column expression that runs inside the JVM and can be
called from SQL, except the DataFrame helper :func:`with_sparse_vector`, which
expands vectors over Arrow batches because that is several times faster than
Spark's interpreted higher-order functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPARSE_SCHEMA = "array<array<double>>"
DENSE_SCHEMA = "array<double>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_split(text: Column, delimiter: str | Column) -> Column:
    """Split at every occurrence of a literal delimiter, keeping empty tokens."""
    if isinstance(delimiter, str):
        pattern = F.lit("\\Q" + delimiter + "\\E")
    else:
        pattern = F.concat(F.lit("\\Q"), delimiter, F.lit("\\E"))
    return F.split(text, pattern, -1)


def vocabulary_slots(tokens: Sequence[str] | Column, delimiter: str | None = None) -> Column:
    """Vocabulary slots: distinct entries in order of first occurrence.

    ``tokens`` is a list of entries, or a text Column split at ``delimiter``.
    """
    if isinstance(tokens, Column):
        return F.array_distinct(literal_split(tokens, delimiter))
    seen: dict[str, None] = {}
    for t in tokens:
        seen.setdefault(t, None)
    return F.array(*[F.lit(t) for t in seen])


def multi_hot_array(tokens: Column | str, vocabulary: Column) -> Column:
    """0/1 vector over ``vocabulary`` slots for an array of tokens.

    Presence, not counts; unknown and empty tokens never match; tokens compare
    exactly. A null array gives null and an empty array gives all zeros.

    Work per row grows with the number of tokens, not the vocabulary: each
    token is looked up once, the distinct slots are sorted, and the runs of
    zeros between them are filled in one pass. Pass the vocabulary as a
    literal array (see :func:`vocabulary_slots`): a vocabulary computed from a
    column would be re-evaluated for every token.
    """
    tokens = _col(tokens)
    slots = F.array_sort(
        F.array_distinct(
            F.filter(
                F.transform(tokens, lambda t: F.when(t != F.lit(""), F.array_position(vocabulary, t).cast("int")).otherwise(0)),
                lambda p: p > 0,
            )
        )
    )
    return F.when(tokens.isNotNull(), ones_at(slots, F.size(vocabulary)))


def ones_at(slots: Column, width: Column | int) -> Column:
    """A 0/1 double array of ``width`` with ones at the sorted distinct 1-based ``slots``."""
    width = F.lit(width) if isinstance(width, int) else width
    prev = F.concat(F.array(F.lit(0).cast("int")), slots.cast("array<int>"))
    filled = F.flatten(
        F.zip_with(
            slots.cast("array<int>"),
            prev,
            lambda p, q: F.when(p.isNull(), F.array().cast(DENSE_SCHEMA)).otherwise(
                F.concat(F.array_repeat(F.lit(0.0), p - q - 1), F.array(F.lit(1.0)))
            ),
        )
    )
    last = F.coalesce(F.array_max(slots.cast("array<int>")), F.lit(0))
    return F.concat(filled, F.array_repeat(F.lit(0.0), (width - last).cast("int")))


def multi_hot_text(text: Column | str, vocabulary: Column, delimiter: str | Column = "|") -> Column:
    """0/1 vector for delimited token text; null or empty text gives null.

    The text splits at every literal ``delimiter``; trailing empty tokens are
    dropped and no token is trimmed, so case, spaces and a no-break space count.
    """
    text = _col(text)
    return F.when(text.isNotNull() & (text != F.lit("")), multi_hot_array(literal_split(text, delimiter), vocabulary))


def _truncate(x: Column) -> Column:
    """Truncate a double toward zero, as an integer index is read."""
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))


#: Characters of a JSON array of numbers or of arrays of numbers.
ARRAY_TEXT = r"\A[-+0-9.eE,\[\] \t\r\n]*\z"


def _parse_array(text: Column | str, schema: str) -> Column:
    """Text that is one JSON array as a whole, else null.

    Spark's reader stops after the first complete value; as a field of an
    object, an array with anything after it no longer parses.
    """
    text = _col(text)
    wrapped = F.concat(F.lit('{"v":'), text, F.lit("}"))
    return F.when(text.rlike(ARRAY_TEXT), F.from_json(wrapped, f"v {schema}")["v"])


def parse_sparse(text: Column | str) -> Column:
    """Parse sparse vector text into ``array<array<double>>`` (null if not JSON)."""
    return _parse_array(text, SPARSE_SCHEMA)


def sparse_size(parsed: Column) -> Column:
    """The declared length of a parsed sparse vector (the header's second number)."""
    return F.get(F.get(parsed, 0), 1)


def sparse_checks(parsed: Column) -> Column:
    """Validity of sparse text by its parsed form (see :func:`sparse_is_valid`).

    The lambdas read only their own element: an outer column referenced inside
    a lambda may be inlined there by the optimizer and recomputed per element.
    """
    header = F.get(parsed, 0)
    size = F.get(header, 1)
    pairs = F.slice(parsed, 2, F.greatest(F.size(parsed) - 1, F.lit(0)))

    def pair_ok(p: Column) -> Column:
        return (
            p.isNotNull()
            & (F.size(p) == 2)
            & F.get(p, 0).isNotNull()
            & F.get(p, 1).isNotNull()
            & (F.get(p, 0) > F.lit(-1.0))
        )

    largest_index = F.array_max(F.transform(pairs, lambda p: F.get(p, 0)))
    ok = (
        parsed.isNotNull()
        & (F.size(parsed) >= 1)
        & header.isNotNull()
        & (F.size(header) == 2)
        & F.get(header, 0).isNotNull()
        & size.isNotNull()
        & ~F.isnan(size)
        & (size >= 0)
        & (F.floor(size) == size)
        & F.forall(pairs, pair_ok)
        & F.coalesce(largest_index < size, F.lit(True))
        & ((size > 0) | (F.size(pairs) == 0))
    )
    return F.coalesce(ok, F.lit(False))


def sparse_is_valid(text: Column | str) -> Column:
    """True when text is valid sparse vector text; never null.

    Valid text is a JSON array whose first element is a number pair
    ``[ignored, size]`` with ``size`` a whole number >= 0, and whose other
    elements are number pairs ``[index, value]`` with ``0 <= trunc(index) < size``.
    Repeated and fractional indexes are allowed.

    This form parses the text inside the expression; on DataFrames prefer
    :func:`with_sparse_vector`, which parses each value once.
    """
    return sparse_checks(parse_sparse(text))


def sparse_to_dense(parsed: Column) -> Column:
    """Expand a parsed, valid sparse vector to a dense ``array<double>``.

    Runs in O(size + pairs): pairs are sorted by (slot, position), the last pair
    of each slot is kept, and the gaps between kept slots are filled with zeros.
    """
    size = sparse_size(parsed).cast("int")
    pairs = F.filter(parsed, lambda p, i: i > 0)
    keyed = F.array_sort(
        F.transform(
            pairs,
            lambda p, i: F.struct(_truncate(F.get(p, 0)).cast("int").alias("k"), i.alias("pos"), F.get(p, 1).alias("v")),
        )
    )
    next_keys = F.filter(F.transform(keyed, lambda e: e["k"]), lambda k, i: i > 0)
    last_per_slot = F.array_compact(
        F.zip_with(keyed, next_keys, lambda e, nk: F.when(nk.isNull() | (nk != e["k"]), e))
    )
    prev_keys = F.concat(F.array(F.lit(-1)), F.transform(last_per_slot, lambda e: e["k"]))
    filled = F.flatten(
        F.zip_with(
            last_per_slot,
            prev_keys,
            lambda e, pk: F.when(e.isNull(), F.array().cast(DENSE_SCHEMA)).otherwise(
                F.concat(F.array_repeat(F.lit(0.0), e["k"] - pk - 1), F.array(e["v"]))
            ),
        )
    )
    last = F.coalesce(F.array_max(F.transform(last_per_slot, lambda e: e["k"])), F.lit(-1))
    return F.concat(filled, F.array_repeat(F.lit(0.0), size - last - 1))


def decode_sparse(text: Column | str) -> Column:
    """Dense vector of valid sparse text, null for invalid or null text."""
    text = _col(text)
    return F.when(sparse_is_valid(text), sparse_to_dense(parse_sparse(text)))


def parse_dense(text: Column | str) -> Column:
    """Parse dense vector text into ``array<double>`` (null if not JSON)."""
    return _parse_array(text, DENSE_SCHEMA)


def dense_checks(parsed: Column, length: int) -> Column:
    ok = (
        parsed.isNotNull()
        & (F.size(parsed) == length)
        & F.forall(parsed, lambda x: x.isNotNull())
    )
    return F.coalesce(ok, F.lit(False))


def dense_is_valid(text: Column | str, length: int) -> Column:
    """True when text is a JSON array of exactly ``length`` numbers; never null."""
    return dense_checks(parse_dense(text), length)


def decode_dense(text: Column | str, length: int) -> Column:
    """The numbers of valid dense vector text as doubles, else null."""
    text = _col(text)
    return F.when(dense_is_valid(text, length), parse_dense(text))


def with_sparse_vector(
    df: DataFrame,
    text: str,
    ok: str = "vector_ok",
    dense: str | None = "dense",
    where: Column | None = None,
    pairs: str | None = None,
) -> DataFrame:
    """Add validity and the dense expansion of sparse text, parsing each value once.

    The parsed form is a column of its own, so the checks and the expansion
    read it instead of parsing the text again. ``where`` limits parsing to the
    rows that need it (others get ``ok`` false and a null vector). The dense
    expansion runs vectorized over Arrow batches (see
    :mod:`leafline.functions.arrow_vectors`), where a valid vector too large to
    expand keeps ``ok`` true and gets a null vector; ``dense=None`` skips it, and
    ``pairs`` keeps the parsed pairs of valid rows under that name instead,
    for consumers (such as the tree scorer) that read sparse input directly.
    """
    from leafline.functions.arrow_vectors import dense_from_pairs

    tmp = f"_{text}_parsed"
    parsed = parse_sparse(text) if where is None else F.when(where, parse_sparse(text))
    staged = df.withColumn(tmp, parsed)
    out = staged.withColumn(ok, sparse_checks(F.col(tmp)))
    valid_pairs = F.when(F.col(ok), F.col(tmp))
    if dense is not None:
        out = out.withColumn(dense, dense_from_pairs(valid_pairs))
    if pairs is not None:
        out = out.withColumn(pairs, valid_pairs)
    return out.drop(tmp)


def with_dense_vector(
    df: DataFrame, text: str, length: int, ok: str = "vector_ok", dense: str = "dense", where: Column | None = None
) -> DataFrame:
    """Add validity and the numbers of dense vector text, parsing each value once."""
    tmp = f"_{text}_parsed"
    parsed = parse_dense(text) if where is None else F.when(where, parse_dense(text))
    staged = df.withColumn(tmp, parsed)
    return (
        staged.withColumn(ok, dense_checks(F.col(tmp), length))
        .withColumn(dense, F.when(F.col(ok), F.col(tmp)))
        .drop(tmp)
    )


def encode_sparse(dense: Column | str) -> Column:
    """Sparse JSON text of a dense array: the header ``[-1.0, n]``, then
    ``[i, v]`` for each non-zero slot in ascending order. Null gives null."""
    dense = _col(dense)
    header = F.array(F.array(F.lit(-1.0), F.size(dense).cast("double")))
    pairs = F.filter(
        F.transform(dense, lambda v, i: F.array(i.cast("double"), v)),
        lambda p: F.get(p, 1) != F.lit(0.0),
    )
    return F.when(dense.isNotNull(), F.to_json(F.concat(header, pairs)))
