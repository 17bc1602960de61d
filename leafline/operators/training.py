"""Retraining the app-based age model with Spark ML.

The fallback leaf of the age tree scores users by their installed apps. When
the saved weights of that model are unavailable, it is retrained from users
whose trusted financial source gives a clean age group. The model is a Spark
ML pipeline: a label indexer (labels by descending frequency), a multinomial
logistic regression over the multi-hot app slots and an index-to-label stage,
so it can be saved with ``PipelineModel.write`` and reused. (Multi-hot slots
are already 0/1, so no slot indexing stage is needed; a boosted-tree learner
is not part of Spark ML for more than two classes.)

Training is distributed by Spark ML; examples are never collected.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.vectors import with_sparse_vector
from leafline.operators.rows import keep_rows
from leafline.operators.trees import AGE_SPEC, unpacked_model_rows
from leafline.plans.catalog import load_spec
from leafline.plans.labeling import custom_leaf_records, union_all
from leafline.plans.spec import Branch, CustomLeaf, ModelLeaf, Node
from leafline.sources.tables import read_table

AGE_LABELS = tuple(str(i) for i in range(9))


def fixed_width(dense: Column, width: int) -> Column:
    """A dense array cut or zero-padded to ``width`` slots (absent slots are zeros).

    Never null, so the vector conversion can be evaluated before or after the
    filter that drops unreadable vectors.
    """
    padded = F.slice(F.concat(dense, F.array_repeat(F.lit(0.0), F.lit(width))), 1, width)
    return F.coalesce(padded, F.array_repeat(F.lit(0.0), F.lit(width)))


def training_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with a decodable app vector and a clean trusted age group (``0``..``8``).

    Vectors are as wide as the widest one, so every slot is used.
    """
    src = read_table(spark, base_dir, "age_sources")
    rows = src.where(F.col("jr_age").isin(*AGE_LABELS)).select("userid", F.col("jr_age").alias("label"), "vector")
    rows = keep_rows(with_sparse_vector(rows, "vector", ok="_ok", dense="_dense"), F.col("_ok"), ["userid", "label", "_dense"])
    width = rows.agg(F.max(F.size("_dense"))).first()[0] or 1
    return rows.select(
        "userid", "label", array_to_vector(fixed_width(F.col("_dense"), width)).alias("features")
    )


def age_model_pipeline(max_iter: int = 100, reg: float = 0.01) -> Pipeline:
    """Label indexer, multinomial classifier and label decoder."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="classIndex", stringOrderType="frequencyDesc"),
            LogisticRegression(
                featuresCol="features",
                labelCol="classIndex",
                family="multinomial",
                maxIter=max_iter,
                regParam=reg,
                elasticNetParam=0.0,
            ),
            IndexToString(inputCol="prediction", outputCol="predictedLabel"),
        ]
    )


def fit_age_model(examples: DataFrame) -> PipelineModel:
    """Fit the age pipeline on ``(label, features)`` rows; the decoder knows the fitted label order."""
    model = age_model_pipeline().fit(examples)
    labels = model.stages[0].labels
    model.stages[-1].setLabels(labels)
    return model


def held_out(userid: Column, folds: int = 5) -> Column:
    """Rows held out for evaluation: ids that are a multiple of ``folds``."""
    return userid % folds == 0


def age_model_refit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on users whose id is not a multiple of 5; predict the held-out rest."""
    examples = training_examples(spark, base_dir)
    model = fit_age_model(examples.where(~held_out(F.col("userid"))))
    test = examples.where(held_out(F.col("userid")))
    return model.transform(test).select("userid", "label", F.col("predictedLabel").alias("predicted"))


def pipeline_leaf(model: PipelineModel, vector: str, suffix: str = ".0") -> CustomLeaf:
    """A tree leaf that labels its rows with a fitted (or saved and loaded) pipeline.

    The leaf decodes ``vector`` as sparse text (rows with unreadable text emit
    nothing), scores it, and emits the predicted label text plus ``suffix``,
    the top class probability and ``vector`` as the source. Slots beyond those
    the model was trained on have no weight.
    """
    width = next(s.numFeatures for s in model.stages if hasattr(s, "numFeatures"))

    def label(rows: DataFrame) -> DataFrame:
        decoded = keep_rows(
            with_sparse_vector(rows.select("id", vector), vector, ok="_ok", dense="_dense"), F.col("_ok"), ["id", "_dense"]
        )
        features = decoded.select("id", array_to_vector(fixed_width(F.col("_dense"), width)).alias("features"))
        scored = model.transform(features)
        return scored.select(
            "id",
            F.concat(F.col("predictedLabel"), F.lit(suffix)).alias("featureValue"),
            F.array_max(vector_to_array("probability")).alias("confidenceScore"),
            F.lit(vector).alias("source"),
        )

    return CustomLeaf(label, "pipeline")


def load_pipeline_leaf(path: str, vector: str, suffix: str = ".0") -> CustomLeaf:
    """:func:`pipeline_leaf` for a pipeline saved with ``PipelineModel.write().save(path)``."""
    return pipeline_leaf(PipelineModel.load(path), vector, suffix)


def replace_model_leaves(node: Node | None, leaf: CustomLeaf) -> Node | None:
    """The same tree with every model leaf replaced by ``leaf``."""
    if isinstance(node, Branch):
        return Branch(node.condition, replace_model_leaves(node.left, leaf), replace_model_leaves(node.right, leaf))
    if isinstance(node, ModelLeaf):
        return leaf
    return node


def age_fallback_labels(spark: SparkSession, base_dir: str, dt: str = "20260307") -> DataFrame:
    """Label age packs no source covers (the tree's model leaf) with the retrained model.

    Trained on every example; the pipeline takes the place of the spec's model
    leaf and labels the day's rows routed there whose vector text is valid.
    featureValue is the group as ``"k.0"``.
    """
    model = fit_age_model(training_examples(spark, base_dir))
    spec = load_spec(read_table(spark, base_dir, "rule_specs"), AGE_SPEC)
    tree = replace_model_leaves(spec.rules, pipeline_leaf(model, "vector"))
    packs = read_table(spark, base_dir, "feature_packs").where(F.col("dt") == dt)
    rows = unpacked_model_rows(packs, spec, keep=("id",))
    return union_all(custom_leaf_records(rows, replace(spec, rules=tree)))
