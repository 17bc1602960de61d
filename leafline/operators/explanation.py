"""Explain the scores of a boosted ensemble by what each vector slot adds.

A slot's contribution is its Shapley value: the mean change of the expected
score when the slot becomes known, over all orders in which slots can. Where a
slot isn't known, a split counts both its children, weighted by how many
rows go there. Each leaf depends on the few slots above it and only on whether a
row follows its path there, so the contributions of every leaf fit a small table
that is made once and read for all rows at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import factorial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.arrow_vectors import sparse_entries
from leafline.operators.ensemble import Ensemble, margins_numpy, softmax
from leafline.operators.scoring import APP_MODEL, app_vectors, model_store

#: Rows followed through all trees at a time.
BLOCK_ROWS = 2000
#: Rows explained at a time; each needs only the trees of its own class.
EXPLAINED_ROWS = 6000


def vector_matrix(ensemble: Ensemble, pairs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slot values (up to the last slot that the trees read) and lengths of parsed sparse vectors."""
    _, sizes, rows, slots, values = sparse_entries(pairs)
    x = np.zeros((len(sizes), max(int(ensemble.feature.max()) + 1, 1)), np.float32)
    read = slots < x.shape[1]
    x[rows[read], slots[read]] = values[read]
    return x, sizes


def children(ensemble: Ensemble, x: np.ndarray, lengths: np.ndarray, nodes: np.ndarray | slice = slice(None)) -> np.ndarray:
    """The child that each row takes at each of ``nodes`` (leaves lead to themselves)."""
    # Each slot and node has its rows side by side in memory, as they are compared node by node.
    slots = np.where(np.arange(x.shape[1])[:, None] < lengths, x.T, np.float32(np.nan))
    value = slots[np.maximum(ensemble.feature[nodes], 0)]
    yes, no, missing = (c[nodes, None].astype(np.int32) for c in (ensemble.yes, ensemble.no, ensemble.missing))
    return np.where(np.isnan(value), missing, np.where(value < ensemble.threshold[nodes, None], yes, no)).T


def visits(ensemble: Ensemble, taken: np.ndarray) -> np.ndarray:
    """How many rows pass each node on their own way down."""
    at = np.broadcast_to(ensemble.root, (len(taken), ensemble.num_trees))
    seen = np.bincount(at.ravel(), minlength=len(ensemble.feature))
    for _ in range(ensemble.depth):
        further = ~ensemble.is_leaf[at]
        at = np.take_along_axis(taken, at, 1)
        seen += np.bincount(at[further], minlength=len(seen))
    return seen


class LeafTable(NamedTuple):
    """What a leaf adds: ``gains[pattern]`` by slot, where bit ``i`` of the pattern says that the row's ``slots[i]`` leads there."""

    slots: list[int]
    steps: list[list[tuple[int, int]]]  # by slot: splits and the children on the way to the leaf
    gains: np.ndarray
    expected: float


def leaf_tables(ensemble: Ensemble, seen: np.ndarray) -> list[list[LeafTable]]:
    """The tables of all leaves by class, given how many rows pass each node."""
    tables: list[list[LeafTable]] = [[] for _ in range(ensemble.num_class)]
    for root, own_class in zip(ensemble.root, ensemble.tree_class):
        waiting: list[tuple[int, dict[int, list[tuple[int, int]]]]] = [(int(root), {})]
        while waiting:
            node, way = waiting.pop()
            if not ensemble.is_leaf[node]:
                slot = int(ensemble.feature[node])
                waiting += [(int(c), {**way, slot: [*way.get(slot, []), (node, int(c))]}) for c in (ensemble.yes[node], ensemble.no[node])]
                continue
            chance = [np.prod([_share(ensemble, seen, *step) for step in steps]) for steps in way.values()]
            tables[own_class].append(LeafTable(list(way), list(way.values()), _gains(chance) * ensemble.leaf_value[node], float(np.prod(chance)) * ensemble.leaf_value[node]))
    return tables


def _share(ensemble: Ensemble, seen: np.ndarray, node: int, child: int) -> float:
    both = seen[ensemble.yes[node]] + seen[ensemble.no[node]]
    return seen[child] / both if both else 0.5


def _gains(chance: list[float]) -> np.ndarray:
    """Shapley values of a product whose factor ``i`` is ``chance[i]`` until known, then 1 or 0 by the pattern's bit."""
    n = len(chance)
    bits = np.arange(1 << n)[:, None] >> np.arange(n) & 1
    weights = np.array([factorial(size) * factorial(n - size - 1) / factorial(n) for size in range(n)])
    gains = np.zeros((1 << n, n))
    for i in range(n):
        # By size, the sum over all sets of known slots: coefficients of the product of (chance + bit * t).
        sums = np.zeros((1 << n, n))
        sums[:, 0] = 1
        for k in range(n):
            if k != i:
                sums[:, 1:] = sums[:, 1:] * chance[k] + sums[:, :-1] * bits[:, k, None]
                sums[:, 0] *= chance[k]
        gains[:, i] = sums @ weights * (bits[:, i] - chance[i])
    return gains


def explain_rows(ensemble: Ensemble, tables: list[list[LeafTable]], x: np.ndarray, lengths: np.ndarray, width: int):
    """Winning class, its margin, its expected margin and each slot's contribution, by row."""
    margins = margins_numpy(ensemble, x, lengths)
    best = softmax(margins).argmax(1)
    added = np.zeros((len(x), width))
    base = np.array([ensemble.base_score + sum(t.expected for t in own) for own in tables])
    for k in np.unique(best):
        rows = np.flatnonzero(best == k)
        splits = np.array(sorted({node for table in tables[k] for steps in table.steps for node, _ in steps}), np.int64)
        taken = dict(zip(splits.tolist(), children(ensemble, x[rows], lengths[rows], splits).T))
        by_slot = np.zeros((width, len(rows)))
        for table in tables[k]:
            if table.slots:
                follows = [reduce(np.logical_and, [taken[node] == child for node, child in steps]) for steps in table.steps]
                pattern = sum(f.astype(np.int64) << i for i, f in enumerate(follows))
                by_slot[table.slots] += table.gains[pattern].T
        added[rows] = by_slot.T
    return best, margins[np.arange(len(x)), best], base[best], added


def explained_labels(spark: SparkSession, vectors: DataFrame, ensemble: Ensemble, width: int) -> DataFrame:
    """``id, featureValue, margin, base, contributions`` for every row of ``userid, _pairs`` (parsed sparse vectors)."""
    shared = spark.sparkContext.broadcast(ensemble)

    def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (batch.slice(k, size) for k in range(0, batch.num_rows, size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value.feature), np.int64)
        for batch in blocks(batches, BLOCK_ROWS):
            x, lengths = vector_matrix(shared.value, pa.concat_arrays([batch.column("_pairs")]))
            seen += visits(shared.value, children(shared.value, x, lengths))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["node", "n"])

    counted = vectors.select("_pairs").mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")).collect()  # a row for each node
    seen = np.zeros(len(ensemble.feature), np.int64)
    for r in counted:
        seen[r.node] = r.n
    tables = spark.sparkContext.broadcast(leaf_tables(ensemble, seen))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, EXPLAINED_ROWS):
            x, lengths = vector_matrix(shared.value, pa.concat_arrays([batch.column("_pairs")]))
            best, margin, base, added = explain_rows(shared.value, tables.value, x, lengths, width)
            offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("userid").cast(pa.string()), pa.array(shared.value.class_labels).take(pa.array(best)), pa.array(margin), pa.array(base),
                 pa.ListArray.from_arrays(offsets, pa.array(added.ravel()))], names=["id", "featureValue", "margin", "base", "contributions"])

    return vectors.select("userid", "_pairs").mapInArrow(explain, "id string, featureValue string, margin double, base double, contributions array<double>")


def explained_app_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app model's label of every user, and how much each app moved its score."""
    store = model_store(spark, base_dir)
    return explained_labels(spark, app_vectors(spark, base_dir), store.ensemble(APP_MODEL), store.catalog[APP_MODEL].num_features)
