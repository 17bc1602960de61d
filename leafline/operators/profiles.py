"""What the label table says about each user: a history of labels and a current profile.

A label is the record's value without a final ``.0``, so field rules (``3``) and
models (``3.0``) agree. Records of one user, model and day are reduced map-side
to the best one before any shuffle. The placeholder id ``"0"``, which stands for
many unmatched accounts, is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.operators.labels import labels, risk_label_probabilities
from leafline.workspace import fresh_dir

PLACEHOLDER_ID = "0"
#: Models whose value is a label, with the profile columns they fill.
PROFILE_LABELS = {
    "age_group": ("age_group", "age_confidence"),
    "marital_status": ("marital_status", "marital_confidence"),
    "income_level": ("income_level", "income_confidence"),
}


def label_text() -> Column:
    """The label in ``featureValue``, however a rule or a model writes whole numbers."""
    return F.regexp_replace("featureValue", r"\.0\z", "")


def _best_first() -> Column:
    """Ascending order of records: highest confidence first, NaN last, then the smallest label."""
    return F.struct(F.isnan("confidenceScore"), -F.col("confidenceScore"), label_text())


def label_history_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user, model and period with an unchanged label.

    ``to_dt`` is the first day of the next period, null for the last. Days
    without a record don't end a period; probability records (NaN) don't count.
    """
    rows = labels(spark, base_dir).where(
        F.col("featureValue").isNotNull() & ~F.isnan("confidenceScore") & (F.col("id") != PLACEHOLDER_ID))
    days = rows.groupBy("model", "id", "dt").agg(F.min_by(label_text(), _best_first()).alias("label"))
    order = Window.partitionBy("model", "id").orderBy("dt")
    starts = days.withColumn("_new", (~F.col("label").eqNullSafe(F.lag("label").over(order))).cast("int"))
    numbered = starts.withColumn("_period", F.sum("_new").over(order))
    periods = numbered.groupBy("model", "id", "_period").agg(
        F.first("label").alias("label"), F.min("dt").alias("from_dt"), F.count(F.lit(1)).alias("labelled_days"))
    following = F.lead("from_dt").over(Window.partitionBy("model", "id").orderBy("from_dt"))
    return periods.select("model", "id", "label", "from_dt", following.alias("to_dt"), "labelled_days")


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user with the current label of every model.

    Each model speaks through the latest day on which it gave the user a value;
    ``risk_probability`` is the largest probability of that day.
    """
    named = labels(spark, base_dir).where(F.col("model").isin(*PROFILE_LABELS) & F.col("featureValue").isNotNull())
    best = F.min_by(F.struct(label_text().alias("label"), F.col("confidenceScore").alias("confidence")), _best_first())
    days = named.groupBy("id", "model", "dt").agg(best.alias("best"))
    risks = risk_label_probabilities(spark, base_dir).where(F.col("p1").isNotNull())
    risk_days = risks.groupBy("id", F.lit("risk_score").alias("model"), "dt").agg(F.max("p1").alias("p1"))
    every = days.unionByName(risk_days, allowMissingColumns=True).where(F.col("id") != PLACEHOLDER_ID)

    def latest(value: str, model: str) -> Column:
        return F.max_by(value, F.when(F.col("model") == model, F.col("dt")))

    users = every.groupBy("id").agg(
        *[latest("best", model).alias(model) for model in PROFILE_LABELS],
        latest("p1", "risk_score").alias("risk_probability"), F.max("dt").alias("last_dt"))
    columns = [c for model, (label, confidence) in PROFILE_LABELS.items()
               for c in (F.col(model)["label"].alias(label), F.col(model)["confidence"].alias(confidence))]
    return users.select("id", *columns, "risk_probability", "last_dt")


def publish(rows: DataFrame, name: str) -> DataFrame:
    """Make ``rows`` the content of the catalog view ``name``.

    They are written to a new folder first and the view is pointed at it last,
    so readers see the previous table or the new one, never a part.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "published")
    rows.write.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS SELECT * FROM parquet.`{path}`", args={"name": name})
    return spark.read.schema(rows.schema).parquet(path)


def user_profile_table(spark: SparkSession, base_dir: str, name: str = "user_profiles") -> DataFrame:
    """Publish the profiles of all users as ``name``, replacing the previous ones."""
    return publish(user_profiles(spark, base_dir), name)


# Reference SQL (DuckDB, tables as views).
LABEL_HISTORY_SQL = r"""
WITH r AS (SELECT model, id, dt, confidenceScore AS c, regexp_replace(featureValue, '\.0$', '') AS label FROM label_store
           WHERE featureValue IS NOT NULL AND CAST(confidenceScore AS VARCHAR) <> 'nan' AND id <> '0'),
d AS (SELECT model, id, dt, label FROM r QUALIFY row_number() OVER (PARTITION BY model, id, dt ORDER BY c DESC, label) = 1),
s AS (SELECT *, CASE WHEN label IS DISTINCT FROM lag(label) OVER w THEN 1 ELSE 0 END AS fresh FROM d
      WINDOW w AS (PARTITION BY model, id ORDER BY dt)),
p AS (SELECT *, sum(fresh) OVER (PARTITION BY model, id ORDER BY dt) AS period FROM s),
g AS (SELECT model, id, period, min(label) AS label, min(dt) AS from_dt, count(*) AS labelled_days FROM p GROUP BY ALL)
SELECT model, id, label, from_dt, lead(from_dt) OVER (PARTITION BY model, id ORDER BY from_dt) AS to_dt, labelled_days FROM g
"""

USER_PROFILES_SQL = r"""
WITH r AS (SELECT id, model, dt, regexp_replace(featureValue, '\.0$', '') AS label, confidenceScore AS c,
             CAST(confidenceScore AS VARCHAR) = 'nan' AS odd
           FROM label_store WHERE featureValue IS NOT NULL AND id <> '0' AND model <> 'risk_score'),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY id, model ORDER BY dt DESC, odd, c DESC, label) = 1),
p AS (SELECT id, dt, TRY_CAST(featureValue AS DOUBLE[]) AS p FROM label_store WHERE model = 'risk_score' AND id <> '0'),
k AS (SELECT id, dt, p[2] AS p1 FROM p WHERE len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY dt DESC, p[2] DESC) = 1),
u AS (SELECT id, model, dt, label, c, NULL AS p1 FROM b UNION ALL SELECT id, 'risk_score', dt, NULL, NULL, p1 FROM k)
SELECT id, max(label) FILTER (WHERE model = 'age_group') AS age_group, max(c) FILTER (WHERE model = 'age_group') AS age_confidence,
  max(label) FILTER (WHERE model = 'marital_status') AS marital_status, max(c) FILTER (WHERE model = 'marital_status') AS marital_confidence,
  max(label) FILTER (WHERE model = 'income_level') AS income_level, max(c) FILTER (WHERE model = 'income_level') AS income_confidence,
  max(p1) AS risk_probability, max(dt) AS last_dt
FROM u GROUP BY id
"""
