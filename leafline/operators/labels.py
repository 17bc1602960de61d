"""Reports over the label table and column encryption of label ids.

The label table keeps bag semantics: ids repeat within a partition and the
placeholder id ``"0"`` can hold a large share of rows. Every report here
aggregates map-side first; per-id results that must meet the records again use
a join (whose skewed keys adaptive execution splits) rather than a window that
would put a hot id's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.crypto import (
    decrypt_deterministic,
    encrypt_deterministic,
    encrypt_randomized,
)
from leafline.sources.tables import read_table

# AES-128 key bytes 00 01 02 ... 0f, as hex: the shared demonstration key of the
# id encryption reports. Production jobs pass their own key.
DEMO_KEY_HEX = "000102030405060708090a0b0c0d0e0f"


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label table under ``base_dir``."""
    return read_table(spark, base_dir, "label_store")


def finite_confidence() -> F.Column:
    """Confidence with NaN (the marker of probability records) read as missing."""
    return F.when(~F.isnan("confidenceScore"), F.col("confidenceScore"))


def label_source_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, distinct users, mean confidence (NaN excluded) and NaN count per (dt, model, source)."""
    return (
        labels(spark, base_dir)
        .groupBy("dt", "model", "source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.avg(finite_confidence()).alias("mean_confidence"),
            F.count(F.when(F.isnan("confidenceScore"), 1)).alias("nan_rows"),
        )
    )


def confident_labels(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """Labels with confidence at or above ``threshold``; NaN never qualifies.

    Spark orders NaN above every number, so a plain ``>=`` would let PMML
    records through; the NaN test is explicit.
    """
    return labels(spark, base_dir).where(~F.isnan("confidenceScore") & (F.col("confidenceScore") >= threshold))


def latest_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's records from the most recent day that labelled them, per model.

    The latest day per (model, id) comes from a map-side combined aggregate and
    meets the records in a semi join, which adaptive execution splits where one
    id holds many of them.
    """
    t = labels(spark, base_dir)
    latest = t.groupBy("model", "id").agg(F.max("dt").alias("dt"))
    return t.join(latest, ["model", "id", "dt"], "left_semi").select(*t.columns)


def duplicate_label_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users labelled more than once within a partition, and how many values they got."""
    return (
        labels(spark, base_dir)
        .groupBy("dt", "model", "id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("featureValue")).alias("distinct_values"),
        )
        .where(F.col("rows") >= 2)
    )


def label_day_diff(
    spark: SparkSession, base_dir: str, model: str = "age_group", before: str = "20260302", after: str = "20260303"
) -> DataFrame:
    """Users whose set of label values changed between two daily partitions.

    A user's value set is small (bounded by the label vocabulary), so it is
    gathered per user with a map-side combined set.
    """
    t = labels(spark, base_dir).where(F.col("model") == model)

    def values_on(day: str, name: str) -> DataFrame:
        return (
            t.where(F.col("dt") == day)
            .groupBy("id")
            .agg(F.array_sort(F.collect_set("featureValue")).alias(name))
        )

    return (
        values_on(before, "before")
        .join(values_on(after, "after"), "id")
        .where(F.col("before") != F.col("after"))
        .select("id", "before", "after")
    )


def approx_confidence_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of confidence per (model, source), NaN ignored.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    about ``1 / accuracy``.
    """
    q = F.percentile_approx("confidenceScore", [0.5, 0.9], accuracy)
    return (
        labels(spark, base_dir)
        .where(~F.isnan("confidenceScore"))
        .groupBy("model", "source")
        .agg(q.alias("_q"))
        .select("model", "source", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"))
    )


def risk_label_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """PMML probability records read back into numeric columns."""
    t = labels(spark, base_dir).where(F.col("model") == "risk_score")
    parsed = F.from_json("featureValue", "array<double>")
    ok = parsed.isNotNull() & (F.size(parsed) == 2) & F.forall(parsed, lambda x: x.isNotNull())
    return t.select(
        "id",
        "dt",
        F.when(ok, F.get(parsed, 0)).alias("p0"),
        F.when(ok, F.get(parsed, 1)).alias("p1"),
        F.isnan("confidenceScore").alias("confidence_is_nan"),
    )


def encrypt_label_ids(spark: SparkSession, base_dir: str, key_hex: str = DEMO_KEY_HEX) -> DataFrame:
    """Label records with ids replaced by deterministic AES-ECB hex ciphertext."""
    return labels(spark, base_dir).select(
        encrypt_deterministic("id", key_hex).alias("id_cipher"),
        "featureValue",
        "confidenceScore",
        "source",
        "dt",
        "model",
    )


def decrypt_label_ids(spark: SparkSession, base_dir: str, key_hex: str = DEMO_KEY_HEX) -> DataFrame:
    """Ids recovered from the ciphertext of :func:`encrypt_label_ids`."""
    return encrypt_label_ids(spark, base_dir, key_hex).select(
        decrypt_deterministic("id_cipher", key_hex).alias("id_plain"),
        "featureValue",
        "confidenceScore",
        "source",
        "dt",
        "model",
    )


def encrypt_ids_gcm(spark: SparkSession, base_dir: str, key_hex: str = DEMO_KEY_HEX) -> DataFrame:
    """Label ids under randomized AES-GCM: equal ids give different ciphertext."""
    return labels(spark, base_dir).select(encrypt_randomized("id", key_hex).alias("id_cipher"), "dt", "model")


# Reference SQL (DuckDB, tables as views).
LABEL_SOURCE_SUMMARY_SQL = """
SELECT dt, model, source, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  avg(CASE WHEN CAST(confidenceScore AS VARCHAR) = 'nan' THEN NULL ELSE confidenceScore END) AS mean_confidence,
  count(*) FILTER (WHERE CAST(confidenceScore AS VARCHAR) = 'nan') AS nan_rows
FROM label_store GROUP BY dt, model, source
"""

CONFIDENT_LABELS_SQL = """
SELECT * FROM label_store WHERE CAST(confidenceScore AS VARCHAR) <> 'nan' AND confidenceScore >= 0.95
"""

LATEST_LABELS_SQL = """
SELECT l.* FROM label_store l
JOIN (SELECT model, id, max(dt) AS dt FROM label_store GROUP BY model, id) m USING (model, id, dt)
"""

DUPLICATE_LABEL_IDS_SQL = """
SELECT dt, model, id, count(*) AS rows,
  count(DISTINCT featureValue) + max(CASE WHEN featureValue IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM label_store GROUP BY dt, model, id HAVING count(*) >= 2
"""

LABEL_DAY_DIFF_SQL = """
WITH b AS (SELECT id, list_sort(list_distinct(list(featureValue) FILTER (WHERE featureValue IS NOT NULL))) AS v
           FROM label_store WHERE model = 'age_group' AND dt = '20260302' GROUP BY id),
a AS (SELECT id, list_sort(list_distinct(list(featureValue) FILTER (WHERE featureValue IS NOT NULL))) AS v
      FROM label_store WHERE model = 'age_group' AND dt = '20260303' GROUP BY id)
SELECT b.id, coalesce(b.v, []) AS before, coalesce(a.v, []) AS after FROM b JOIN a USING (id)
WHERE coalesce(b.v, []) <> coalesce(a.v, [])
"""

RISK_LABEL_PROBABILITIES_SQL = """
SELECT id, dt,
  CASE WHEN len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL THEN p[1] END AS p0,
  CASE WHEN len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL THEN p[2] END AS p1,
  CAST(confidenceScore AS VARCHAR) = 'nan' AS confidence_is_nan
FROM (SELECT *, TRY_CAST(featureValue AS DOUBLE[]) AS p FROM label_store WHERE model = 'risk_score')
"""
