"""What each source of a rule tree is worth: the labels that depend on it.

Every row is labelled as it is and once more without each source that it holds. The
copies leave one scan together, so the tree is applied in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators.scoring import model_store
from leafline.operators.trees import AGE_SPEC, unpacked_model_rows
from leafline.plans.catalog import load_spec
from leafline.plans.labeling import ModelStore, label_rows
from leafline.plans.spec import Spec
from leafline.sources.tables import read_table
from leafline.workspace import fresh_dir


def _record() -> Column:
    """The label, however a rule or a model writes it, and its confidence; null if the row gets no record."""
    label = F.regexp_replace("featureValue", r"\.0\z", "")
    return F.when(F.col("_emit"), F.struct(label.alias("label"), F.col("confidenceScore").alias("confidence")))


def source_impact(rows: DataFrame, spec: Spec, store: ModelStore | None) -> DataFrame:
    """``source, labelled_rows, lost_rows, changed_rows, weakened_rows`` for each field of the spec.

    ``rows`` holds ``id`` and the spec's fields. Rows that differ in no field are labelled once.
    """
    spark, fields = rows.sparkSession, list(spec.fields)
    distinct = rows.groupBy(*fields).agg(F.count("*").alias("_n")).withColumn("id", F.uuid())
    path = fresh_dir(spark, "distinct-rows")
    distinct.write.parquet(path)
    distinct = spark.read.schema(distinct.schema).parquet(path)
    # A row loses nothing with a source that it doesn't hold.
    losses = F.array_compact(F.array(F.lit(""), *[F.when(F.col(f).isNotNull(), F.lit(f)) for f in fields]))
    copies = distinct.withColumn("_lost", F.explode(losses))
    copies = copies.select("id", "_n", "_lost", *[F.when(F.col("_lost") != f, F.col(f)).alias(f) for f in fields])
    found = label_rows(copies, spec, store, keep=("id", "_n", "_lost")).select("id", "_n", "_lost", _record().alias("record"))
    outcome = F.struct("_lost", F.struct("record").alias("outcome"))
    users = found.groupBy("id", "_n").agg(F.map_from_entries(F.collect_list(outcome)).alias("outcomes"))
    whole = F.col("outcomes")[""]["record"]
    pairs = users.where(whole.isNotNull()).select("_n", whole.alias("whole"), "outcomes", F.explode(F.array(*map(F.lit, fields))).alias("source"))
    without = F.col("outcomes")[F.col("source")]
    pairs = pairs.select("_n", "source", "whole", F.when(without.isNull(), F.col("whole")).otherwise(without["record"]).alias("record"))
    has, same = F.col("record").isNotNull(), F.col("record.label").eqNullSafe(F.col("whole.label"))

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0)).alias(name)

    counts = pairs.groupBy("source").agg(
        F.sum("_n").alias("labelled_rows"), total(~has, "lost_rows"), total(has & ~same, "changed_rows"),
        total(has & same & (F.col("record.confidence") < F.col("whole.confidence")), "weakened_rows"))
    every = spark.createDataFrame([(f,) for f in fields], "source string")
    return every.join(counts, "source", "left").na.fill(0)


def age_source_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of all age packs that each source carries."""
    store = model_store(spark, base_dir)
    spec = load_spec(read_table(spark, base_dir, "rule_specs"), AGE_SPEC, store.catalog)
    return source_impact(unpacked_model_rows(read_table(spark, base_dir, "feature_packs"), spec, keep=("id",)), spec, store)
