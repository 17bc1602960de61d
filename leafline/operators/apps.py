"""Installed-app features of the wide age source table.

The app vocabulary is a one-row configuration table; its entries become a
literal array in the plan (about two hundred short names). App lists are split,
encoded and counted with Spark's array functions; token counts are combined
map-side, so a popular app is one partial row per task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.functions.crypto import encrypt_deterministic
from leafline.functions.vectors import (
    encode_sparse,
    literal_split,
    multi_hot_array,
    multi_hot_text,
    vocabulary_slots,
    with_sparse_vector,
)
from leafline.operators.packs import AGE_VALUES
from leafline.operators.rows import keep_rows
from leafline.plans.catalog import collect_bounded
from leafline.sources.tables import read_table
from leafline.workspace import fresh_dir

APP_VOCABULARY = "app_v1"
# A vocabulary is inlined into the plan and each token is looked up by a scan
# of it, so it must stay a configuration-sized list.
MAX_VOCABULARY_CHARS = 1_000_000
MAX_VOCABULARY_ENTRIES = 50_000


def vocabulary(spark: SparkSession, base_dir: str, name: str = APP_VOCABULARY) -> tuple[list[str], str]:
    """Entries and delimiter of a named vocabulary (entries in stored order)."""
    rows = collect_bounded(
        read_table(spark, base_dir, "vocabularies").where(F.col("vocab_name") == name).select("tokens", "delimiter"),
        1,
        f"vocabulary {name!r}",
    )
    if not rows:
        raise KeyError(f"no vocabulary named {name!r}")
    tokens, delimiter = rows[0].tokens, rows[0].delimiter
    entries = tokens.split(delimiter)
    if len(tokens) > MAX_VOCABULARY_CHARS or len(entries) > MAX_VOCABULARY_ENTRIES:
        raise ValueError(f"vocabulary {name!r} is too large to inline")
    return entries, delimiter


def sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide age source table under ``base_dir``."""
    return read_table(spark, base_dir, "age_sources")


def app_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """0/1 vector of each user's installed apps in vocabulary slot order."""
    entries, _ = vocabulary(spark, base_dir)
    vocab = vocabulary_slots(entries)
    return sources(spark, base_dir).select("userid", "updated_at", multi_hot_text("app_list", vocab, "|").alias("multi_hot"))


def multi_hot_of_arrays(df: DataFrame, apps: str, entries: list[str]) -> Column:
    """0/1 vector of an array column of app names over the vocabulary slots."""
    return multi_hot_array(apps, vocabulary_slots(entries))


def app_tokens(df: DataFrame) -> DataFrame:
    """One row per (source row, distinct non-empty app token)."""
    tokens = F.array_distinct(F.filter(literal_split(F.col("app_list"), "|"), lambda t: t != ""))
    return df.select(F.explode(tokens).alias("token"))


def approx_top_apps(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` apps held by most users, with their user counts.

    Counts are exact (a map-side combined count per token), which meets any
    approximation bound; the top ``k`` is taken without a global sort.
    """
    counts = app_tokens(sources(spark, base_dir)).groupBy("token").agg(F.count(F.lit(1)).alias("users_estimate"))
    return counts.orderBy(F.col("users_estimate").desc(), F.col("token")).limit(k)


def unknown_app_tokens(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most common app names missing from the vocabulary, ranked."""
    entries, _ = vocabulary(spark, base_dir)
    tokens = app_tokens(sources(spark, base_dir)).where(~F.col("token").isin(*entries))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("token")).limit(k)
    return top.select("token", "rows", F.row_number().over(Window.orderBy(F.col("rows").desc(), "token")).alias("rank"))


def decode_app_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse app-vector text expanded to dense arrays; unreadable text left out."""
    src = sources(spark, base_dir).where(F.col("vector").isNotNull()).select("userid", "updated_at", "vector")
    return keep_rows(with_sparse_vector(src, "vector"), F.col("vector_ok"), ["userid", "updated_at", "dense"])


def encode_sparse_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense app vectors encoded back to compact sparse text."""
    return decode_app_vectors(spark, base_dir).select("userid", "updated_at", encode_sparse("dense").alias("sparse"))


SOURCE_FIELDS = ("xinan_age", "jl_age", "umc_age", "yc_age")


def source_confidence_estimate(spark: SparkSession, base_dir: str, trusted: str = "jr_age") -> DataFrame:
    """Each source's agreement with the trusted source: the basis of leaf confidences."""
    src = sources(spark, base_dir)
    aggs = []
    for s in SOURCE_FIELDS:
        both = F.col(trusted).isNotNull() & F.col(s).isNotNull()
        aggs.append(F.count(F.when(both, 1)).alias(f"{s}__both"))
        aggs.append(F.count(F.when(both & (F.col(trusted) == F.col(s)), 1)).alias(f"{s}__agree"))
    wide = src.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("source"), F.col(f"{s}__both").alias("b"), F.col(f"{s}__agree").alias("a"))
                    for s in SOURCE_FIELDS
                ]
            )
        ).alias("r")
    )
    return long.select(
        F.col("r.source").alias("source"),
        F.col("r.b").alias("both_rows"),
        F.col("r.a").alias("agree_rows"),
        F.when(F.col("r.b") > 0, F.col("r.a") / F.col("r.b")).alias("precision"),
    )


def age_label_index(spark: SparkSession, base_dir: str, column: str = "jr_age") -> DataFrame:
    """Label texts indexed by descending frequency, ties in code-point order.

    The counts are range-partitioned by that order and ranked within each
    partition, so dirty data with very many label texts never meets in one task.
    """
    counts = (
        sources(spark, base_dir)
        .where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("label"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc(), F.col("label")]
    path = fresh_dir(spark, "label-counts")
    counts.repartitionByRange(*order).select("label", "rows", F.spark_partition_id().alias("part")).write.parquet(path)
    ranged = spark.read.schema("label string, rows bigint, part int").parquet(path)
    # One row per partition.
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return ranged.join(F.broadcast(offsets), "part").select("label", "rows", (F.col("before") + rank - 1).cast("int").alias("class_index"))


def app_vocabulary_selection(spark: SparkSession, base_dir: str, size: int = 205) -> DataFrame:
    """The ``size`` installed apps that best separate age groups, as slots of a new vocabulary.

    An app's gain is how much splitting the users by it lowers the Gini impurity
    of their trusted age groups. Each app is one row of nine counts, combined map-side.
    """
    known = sources(spark, base_dir).where(F.col("jr_age").isin(*AGE_VALUES) & (F.col("app_list") != ""))
    sizes = dict.fromkeys(AGE_VALUES, 0) | {r.jr_age: r.n for r in known.groupBy("jr_age").agg(F.count("*").alias("n")).collect()}
    n = F.lit(float(max(1, sum(sizes.values()))))
    tokens = known.select("jr_age", F.explode(F.array_distinct(F.split("app_list", r"\|", -1))).alias("token")).where("token != ''")
    counted = tokens.groupBy("token").agg(F.count("*").alias("rows"), *[F.count_if(F.col("jr_age") == a).alias(f"_{a}") for a in AGE_VALUES])

    def impurity(groups: list[Column], whole: Column) -> Column:
        squares = sum(((g / whole) * (g / whole) for g in groups), F.lit(0.0))
        return F.when(whole > 0, 1 - squares).otherwise(0.0)

    rest = n - F.col("rows")
    having = impurity([F.col(f"_{a}") for a in AGE_VALUES], F.col("rows"))
    others = impurity([sizes[a] - F.col(f"_{a}") for a in AGE_VALUES], rest)
    gain = F.round(impurity([F.lit(sizes[a]) for a in AGE_VALUES], n) - F.col("rows") / n * having - rest / n * others, 10)
    best = counted.select("token", "rows", gain.alias("gain")).orderBy(F.desc("gain"), "token").limit(size)
    slot = F.row_number().over(Window.orderBy(F.desc("gain"), "token")) - 1  # over the chosen rows only
    return best.select(slot.alias("slot"), "token", "rows", "gain")


def register_label_functions(spark: SparkSession, key_hex: str) -> None:
    """Register ``multi_hot(text, vocabulary_text, delimiter)`` and ``id_codec(text, flag)`` for SQL.

    ``multi_hot`` uses the helper ``ones_at(slots, width)``, registered too.

    Both are SQL functions over built-in expressions, so queries calling them
    run without a Python worker. ``id_codec`` encrypts for flag ``'encode'``,
    decrypts for ``'decode'`` and fails the query for any other flag. The key
    is part of the function body and so of query plans that call it.
    """
    # Work grows with the tokens of a row: each token is looked up in the
    # vocabulary once, and ones are placed between runs of zeros.
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION ones_at(slots ARRAY<INT>, width INT) RETURNS ARRAY<DOUBLE> RETURN "
        "concat(flatten(zip_with(slots, concat(array(0), slots), (p, q) -> "
        "IF(p IS NULL, CAST(array() AS ARRAY<DOUBLE>), concat(array_repeat(0.0D, p - q - 1), array(1.0D))))), "
        "array_repeat(0.0D, width - coalesce(array_max(slots), 0)))"
    )
    vocab = "array_distinct(split(vocabulary_text, concat('\\\\Q', delimiter, '\\\\E'), -1))"
    tokens = "split(text, concat('\\\\Q', delimiter, '\\\\E'), -1)"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION multi_hot(text STRING, vocabulary_text STRING, delimiter STRING) "
        "RETURNS ARRAY<DOUBLE> RETURN CASE WHEN text IS NULL OR text = '' THEN NULL ELSE "
        f"ones_at(array_sort(array_distinct(filter(transform({tokens}, "
        f"t -> IF(t <> '', CAST(array_position({vocab}, t) AS INT), 0)), p -> p > 0))), size({vocab})) END"
    )
    if not all(c in "0123456789abcdefABCDEF" for c in key_hex):
        raise ValueError("key must be hex text")
    key = f"unhex('{key_hex}')"
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION id_codec(text STRING, flag STRING) RETURNS STRING RETURN "
        f"CASE flag WHEN 'encode' THEN hex(aes_encrypt(encode(text, 'UTF-8'), {key}, 'ECB', 'PKCS')) "
        "WHEN 'decode' THEN CASE WHEN text IS NOT NULL AND NOT text RLIKE '\\\\A([0-9A-Fa-f]{2})*\\\\z' "
        "THEN CAST(raise_error(concat('not hex ciphertext: ', text)) AS STRING) "
        f"ELSE CAST(aes_decrypt(unhex(text), {key}, 'ECB', 'PKCS') AS STRING) END "
        "ELSE CAST(raise_error(concat('id_codec flag must be encode or decode, not ', coalesce(flag, 'null'))) "
        "AS STRING) END"
    )


def sql_label_functions(spark: SparkSession, base_dir: str, key_hex: str = "000102030405060708090a0b0c0d0e0f") -> DataFrame:
    """Multi-hot encoding and id encryption called from SQL text."""
    register_label_functions(spark, key_hex)
    entries, delimiter = vocabulary(spark, base_dir)
    view = f"age_sources_{uuid.uuid4().hex}"
    sources(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT userid, multi_hot(app_list, :vocab, '|') AS multi_hot, "
        "id_codec(CAST(userid AS STRING), 'encode') AS id_cipher FROM IDENTIFIER(:view)",
        args={"vocab": delimiter.join(entries), "view": view},
    )


def encrypt_ids(df: DataFrame, column: str, key_hex: str) -> DataFrame:
    """Replace ``column`` with its deterministic AES ciphertext (joinable across tables)."""
    return df.withColumn(column, encrypt_deterministic(column, key_hex))


# Reference SQL (DuckDB, tables as views).
APP_MULTI_HOT_SQL = """
WITH v AS (SELECT list_distinct_ordered AS slots FROM (
  SELECT list_filter(t, lambda x, i: list_position(t, x) = i) AS list_distinct_ordered
  FROM (SELECT string_split(tokens, '|') AS t FROM vocabularies WHERE vocab_name = 'app_v1')))
SELECT userid, updated_at,
  CASE WHEN app_list IS NULL OR app_list = '' THEN NULL ELSE
    list_transform(slots, lambda w: CASE WHEN w <> '' AND list_contains(string_split(app_list, '|'), w)
                   THEN 1.0 ELSE 0.0 END)
  END AS multi_hot
FROM age_sources, v
"""

UNKNOWN_APP_TOKENS_SQL = """
WITH v AS (SELECT unnest(string_split(tokens, '|')) AS token FROM vocabularies WHERE vocab_name = 'app_v1'),
t AS (SELECT DISTINCT rid, token FROM (
  SELECT row_number() OVER () AS rid, unnest(string_split(app_list, '|')) AS token FROM age_sources) WHERE token <> ''),
c AS (SELECT token, count(*) AS rows FROM t WHERE token NOT IN (SELECT token FROM v) GROUP BY token)
SELECT token, rows, CAST(rank AS INTEGER) AS rank FROM (
  SELECT token, rows, row_number() OVER (ORDER BY rows DESC, token) AS rank FROM c) WHERE rank <= 20
"""

SOURCE_CONFIDENCE_SQL = """
SELECT s AS source, count(*) FILTER (WHERE jr_age IS NOT NULL AND v IS NOT NULL) AS both_rows,
  count(*) FILTER (WHERE jr_age IS NOT NULL AND v IS NOT NULL AND jr_age = v) AS agree_rows,
  CASE WHEN both_rows > 0 THEN agree_rows / both_rows END AS precision
FROM (SELECT jr_age, 'xinan_age' AS s, xinan_age AS v FROM age_sources UNION ALL
      SELECT jr_age, 'jl_age', jl_age FROM age_sources UNION ALL
      SELECT jr_age, 'umc_age', umc_age FROM age_sources UNION ALL
      SELECT jr_age, 'yc_age', yc_age FROM age_sources)
GROUP BY s
"""

AGE_LABEL_INDEX_SQL = """
SELECT label, rows, CAST(row_number() OVER (ORDER BY rows DESC, label) - 1 AS INTEGER) AS class_index
FROM (SELECT jr_age AS label, count(*) AS rows FROM age_sources WHERE jr_age IS NOT NULL GROUP BY jr_age)
"""

APP_SELECTION_SQL = """
WITH k AS (SELECT row_number() OVER () AS r, jr_age, app_list FROM age_sources
           WHERE jr_age IN ('0', '1', '2', '3', '4', '5', '6', '7', '8') AND app_list <> ''),
a AS (SELECT jr_age, count(*) AS n FROM k GROUP BY jr_age),
t AS (SELECT DISTINCT r, jr_age, unnest(string_split(app_list, '|')) AS token FROM k),
h AS (SELECT token, jr_age, count(*) AS n FROM t WHERE token <> '' GROUP BY ALL),
w AS (SELECT token, sum(n) AS k FROM h GROUP BY token),
g AS (SELECT w.token, w.k, a.n AS whole, coalesce(h.n, 0) AS held, (SELECT sum(n) FROM a) AS n
      FROM w CROSS JOIN a LEFT JOIN h ON h.token = w.token AND h.jr_age = a.jr_age),
i AS (SELECT token, k, n, 1 - sum((whole / n) ** 2) AS every, 1 - sum((held / k) ** 2) AS having_it,
        CASE WHEN n > k THEN 1 - sum(((whole - held) / nullif(n - k, 0)) ** 2) ELSE 0 END AS others FROM g GROUP BY token, k, n),
s AS (SELECT token, CAST(k AS BIGINT) AS rows, round(every - k / n * having_it - (n - k) / n * others, 10) AS gain FROM i)
SELECT CAST(row_number() OVER (ORDER BY gain DESC, token) - 1 AS INTEGER) AS slot, token, rows, gain FROM s
ORDER BY gain DESC, token LIMIT 205
"""
