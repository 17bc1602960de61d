"""Model scoring reports: boosted-tree labels and probabilities, PMML scores.

The app model scores users' app vectors from the wide age source table; the
PMML risk model scores unpacked risk packs. Both run as one scan with the
model applied per Arrow batch or as Column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.vectors import with_sparse_vector
from leafline.functions.packing import is_decimal
from leafline.operators.ensemble import label_of, probabilities, top_class
from leafline.operators.packs import risk_unpacked
from leafline.operators.rows import keep_rows
from leafline.operators.pmml import probability_of
from leafline.plans.labeling import ModelStore
from leafline.sources.tables import read_table

APP_MODEL = "age_applist_v3"
RISK_MODEL = "risk_lr_v7"
AGE_SOURCES = ("jr_age", "xinan_age", "jl_age", "umc_age", "yc_age")


def model_store(spark: SparkSession, base_dir: str) -> ModelStore:
    return ModelStore(
        spark, read_table(spark, base_dir, "model_catalog"), read_table(spark, base_dir, "ensemble_nodes")
    )


def app_vectors(spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("userid",)) -> DataFrame:
    """age_sources rows whose app vector decodes: ``columns`` plus the parsed pairs.

    Only the named columns are read; rows leave through a generator, which
    later projections cannot prune through.
    """
    src = read_table(spark, base_dir, "age_sources").select(*dict.fromkeys((*columns, "vector")))
    decoded = with_sparse_vector(src, "vector", ok="_vector_ok", dense=None, pairs="_pairs")
    return keep_rows(decoded, F.col("_vector_ok"), [*columns, "_pairs"])


def app_probabilities(
    spark: SparkSession, base_dir: str, columns: tuple[str, ...] = ("userid",), model: str = APP_MODEL
) -> tuple[DataFrame, object]:
    store = model_store(spark, base_dir)
    ens = store.ensemble(model)
    rows = app_vectors(spark, base_dir, columns)
    scored = rows.withColumn("_probs", probabilities(spark, ens, F.col("_pairs"), sparse=True))
    return scored, ens


def app_model_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label records of the app model: top class label and its probability."""
    scored, ens = app_probabilities(spark, base_dir)
    index, best = top_class(F.col("_probs"))
    return scored.select(
        F.col("userid").cast("string").alias("id"),
        label_of(ens, index).alias("featureValue"),
        best.alias("confidenceScore"),
        F.lit("vector").alias("source"),
    )


def ensemble_class_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every class probability of the app model, one row per user and class."""
    scored, ens = app_probabilities(spark, base_dir)
    labels = F.array(*[F.lit(x) for x in ens.class_labels])
    return scored.select(
        "userid", F.posexplode(F.arrays_zip(labels.alias("class_label"), F.col("_probs").alias("probability")))
    ).select(
        "userid",
        F.col("pos").cast("int").alias("class_index"),
        F.col("col.class_label").alias("class_label"),
        F.col("col.probability").alias("probability"),
    )


def model_vs_source_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the app model's label agrees numerically with each age source."""
    scored, ens = app_probabilities(spark, base_dir, AGE_SOURCES)
    index, _ = top_class(F.col("_probs"))
    rows = scored.select(*AGE_SOURCES, label_of(ens, index).alias("_label"))
    predicted = F.col("_label").try_cast("double")
    aggs = []
    for s in AGE_SOURCES:
        text = F.trim(F.col(s))
        number = F.when(is_decimal(text), text.try_cast("double"))
        aggs.append(F.count(number).alias(f"{s}__both"))
        aggs.append(F.count(F.when(number == predicted, 1)).alias(f"{s}__agree"))
    wide = rows.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("source"), F.col(f"{s}__both").alias("b"), F.col(f"{s}__agree").alias("a"))
                    for s in AGE_SOURCES
                ]
            )
        ).alias("r")
    )
    return long.select(
        F.col("r.source").alias("source"),
        F.col("r.b").alias("both_rows"),
        F.col("r.a").alias("agree_rows"),
        F.when(F.col("r.b") > 0, F.col("r.a") / F.col("r.b")).alias("agreement_rate"),
    )


def pmml_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of class "1" from the catalog's PMML model for every risk row."""
    store = model_store(spark, base_dir)
    model = store.pmml(RISK_MODEL)
    return risk_unpacked(spark, base_dir).select("id", "dt", probability_of(model, "1").alias("p"))
