"""Turn a model's raw confidence into the measured chance that its label is right.

Examples are counted by confidence in thousandths, so a table of about a thousand
steps holds all that a rising curve can learn from any number of users. Pooling
neighbouring steps that fall gives the closest curve that never does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators.ensemble import label_of, top_class
from leafline.operators.packs import AGE_VALUES
from leafline.operators.scoring import app_probabilities
from leafline.workspace import fresh_dir

STEPS = 1000


def step_of(confidence: Column | str) -> Column:
    """Confidence in thousandths, rounded down."""
    return F.floor((F.col(confidence) if isinstance(confidence, str) else confidence) * STEPS).cast("int")


def rising_curve(counts: Sequence[tuple[int, int, int]]) -> list[tuple[int, float]]:
    """``(step, value)`` for ``(step, n, right)`` in order of steps: the closest values, by squared error, that never fall."""
    pools: list[list] = []  # n, right, steps
    for step, n, right in sorted(counts):
        pools.append([n, right, [step]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n, right, steps = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + right, pools[-1][2] + steps]
    return [(step, right / n) for n, right, steps in pools for step in steps]


def fit_calibration(examples: DataFrame) -> DataFrame:
    """``step, value`` for every step from 0 to 1000, from ``confidence, is_right``; null values without any example.

    A step without examples has the value of the nearest lower one with some, or else of the lowest.
    """
    counts = examples.groupBy(step_of("confidence").alias("step")).agg(F.count("*").alias("n"), F.count_if("is_right").alias("right"))
    curve = dict(rising_curve([tuple(r) for r in counts.collect()]))  # a row for each step
    value, rows = next(iter(curve.values()), None), []
    for step in range(STEPS + 1):
        value = curve.get(step, value)
        rows.append((step, value))
    return examples.sparkSession.createDataFrame(rows, "step int, value double")


def calibrated(records: DataFrame, calibration: DataFrame, confidence: str, into: str) -> DataFrame:
    """``records`` with the calibrated value of ``confidence``; ``calibration`` is a table of :func:`fit_calibration`."""
    steps = F.broadcast(calibration.select(F.col("step").alias("_step"), F.col("value").alias(into)))
    return records.join(steps, step_of(confidence) == F.col("_step"), "left").drop("_step")


def calibrated_app_labels(spark: SparkSession, base_dir: str, calibration: str | None = None) -> DataFrame:
    """App model labels with their measured chance to be right.

    Users with a trusted age group are the examples. ``calibration`` is the folder
    that the fitted table is saved to, for label jobs to apply; by default a new one.
    """
    scored, ensemble = app_probabilities(spark, base_dir, ("userid", "jr_age"))
    index, best = top_class(F.col("_probs"))
    path = fresh_dir(spark, "scored-users")
    scored.select(F.col("userid").cast("string").alias("id"), label_of(ensemble, index).alias("featureValue"), best.alias("raw_confidence"), "jr_age").write.parquet(path)
    records = spark.read.parquet(path)
    known = records.where(F.col("jr_age").isin(*AGE_VALUES))
    right = F.col("featureValue").try_cast("double") == F.col("jr_age").cast("double")
    calibration = calibration or fresh_dir(spark, "calibration")
    fit_calibration(known.select(F.col("raw_confidence").alias("confidence"), right.alias("is_right"))).write.parquet(calibration)
    return calibrated(records.drop("jr_age"), spark.read.parquet(calibration), "raw_confidence", "calibrated_confidence")
