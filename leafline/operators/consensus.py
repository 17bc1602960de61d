"""Label marital status where no source is trusted, from how the sources agree.

Every source has an unknown reliability. Expectation maximization (after Dawid
and Skene) weighs the statuses of each row by the reliabilities and learns these
from the weights in turn. Rows with the same four values weigh the same, so it
runs on the counts of value combinations: at most 624, whatever the table size.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.operators.packs import MARITAL_VALUES
from leafline.operators.trees import marital_unpacked

log = logging.getLogger(__name__)

STATUSES = tuple(sorted(MARITAL_VALUES))
FIRST_RELIABILITY = 0.8
TOLERANCE = 1e-9


def learn_reliability(values: np.ndarray, counts: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each class for each row of ``values``, and the reliability of each source.

    ``values`` holds one class number per source, -1 where it has none;
    ``counts`` says how often each row occurs.
    """
    given = values >= 0
    said = values[:, :, None] == np.arange(classes)
    reliability = np.full(values.shape[1], FIRST_RELIABILITY)
    share = np.full(classes, 1 / classes)
    while True:
        likely = np.where(said, reliability[:, None], ((1 - reliability) / (classes - 1))[:, None])
        weights = share * np.where(given[:, :, None], likely, 1.0).prod(axis=1)
        weights /= weights.sum(axis=1, keepdims=True)
        new_share = counts @ weights / counts.sum()
        right = counts @ np.where(said, weights[:, None, :], 0.0).sum(axis=2)
        new_reliability = (1 + right) / (2 + counts @ given)
        moved = max(np.abs(new_share - share).max(), np.abs(new_reliability - reliability).max())
        share, reliability = new_share, new_reliability
        if moved <= TOLERANCE:
            return weights, reliability


def _cleaned(spark: SparkSession, base_dir: str) -> tuple[list[str], DataFrame]:
    """Marital rows with the status number each source gives, -1 for none; rows without any are left out."""
    spec, rows = marital_unpacked(spark, base_dir)
    sources = list(spec.fields)
    statuses = F.array(*map(F.lit, STATUSES))
    numbers = [F.coalesce(F.array_position(statuses, F.lower(F.trim(s))).cast("int") - 1, F.lit(-1)).alias(s) for s in sources]
    return sources, rows.select("id", "dt", *numbers).where(F.greatest(*sources) >= 0)


def _learned(sources: list[str], rows: DataFrame) -> tuple[list[tuple], dict[str, float]]:
    """``(*values, status, weight)`` of each combination of values, and each source's reliability."""
    seen = rows.groupBy(*sources).agg(F.count(F.lit(1)).alias("n")).orderBy(*sources).collect()
    if not seen:
        return [], {}
    table = np.array([tuple(r) for r in seen], np.int64)
    values = table[:, :-1]
    weights, reliability = learn_reliability(values, table[:, -1].astype(float), len(STATUSES))
    best = weights.argmax(axis=1)
    found = [(*map(int, v), STATUSES[b], float(w[b])) for v, b, w in zip(values, best, weights)]
    return found, dict(zip(sources, map(float, reliability)))


def source_reliability(spark: SparkSession, base_dir: str) -> DataFrame:
    """``source, reliability``: how often each marital source is right, for use as leaf confidence."""
    _, reliability = _learned(*_cleaned(spark, base_dir))
    return spark.createDataFrame(list(reliability.items()), "source string, reliability double")


def marital_consensus_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The likeliest status of every marital row with at least one known value, and its weight."""
    sources, rows = _cleaned(spark, base_dir)
    found, reliability = _learned(sources, rows)
    log.info("learned reliability of the marital sources: %s", reliability)
    schema = ", ".join(f"{s} int" for s in sources) + ", featureValue string, confidenceScore double"
    labels = spark.createDataFrame(found, schema)  # one row per combination of values
    return rows.join(F.broadcast(labels), sources).select("id", "dt", "featureValue", "confidenceScore")
