"""Boosted multiclass tree ensembles stored as node rows, scored on Spark.

An ensemble is a table of nodes: ``tree_id``, ``class_index``, ``node_id`` (0 is
the root), ``feature_index``, ``threshold``, ``yes_node`` (taken when the value
is below the threshold), ``no_node``, ``missing_node`` (taken when the value is
NaN or the slot lies beyond the vector) and ``leaf_value``. The margin of class
``c`` is ``base_score`` plus the leaf values of the trees of class ``c``; class
probabilities are the softmax of the margins. Splits compare 32-bit floats.

Two strategies score the same model:

* :func:`probability_columns` inlines every tree as nested ``CASE`` Columns. It
  stays in the JVM but the generated code grows with the trees; use it for a
  few dozen trees.
* :func:`probabilities` walks all trees at once in NumPy over Arrow batches.
  The node arrays travel once per executor as a broadcast variable.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.plans.catalog import CatalogEntry, collect_bounded

MAX_NODES = 5_000_000


@dataclass
class Ensemble:
    """Node arrays of one ensemble, indexed by a global node position."""

    name: str
    class_labels: tuple[str, ...]
    base_score: float
    tree_class: np.ndarray  # (trees,) class index of each tree
    root: np.ndarray  # (trees,) global position of each root
    feature: np.ndarray  # (nodes,) slot read by a split; -1 on leaves
    threshold: np.ndarray  # (nodes,) float32
    yes: np.ndarray
    no: np.ndarray
    missing: np.ndarray
    leaf_value: np.ndarray  # (nodes,) float64; 0 on splits
    is_leaf: np.ndarray
    depth: int
    tree_ids: np.ndarray
    node_ids: np.ndarray

    @property
    def num_class(self) -> int:
        return len(self.class_labels)

    @property
    def num_trees(self) -> int:
        return len(self.root)


def load_ensemble(nodes: DataFrame, entry: CatalogEntry, max_nodes: int = MAX_NODES) -> Ensemble:
    """Read one model's nodes (repeated node rows are copies and count once).

    The collect is bounded by ``max_nodes``; a model larger than that is not
    a configuration artifact and is refused.
    """
    rows = collect_bounded(
        nodes.where(F.col("model_name") == entry.model_name)
        .dropDuplicates(["tree_id", "node_id"])
        .select("tree_id", "class_index", "node_id", "feature_index", "threshold", "yes_node", "no_node",
                "missing_node", "leaf_value"),
        max_nodes,
        f"ensemble {entry.model_name!r}",
    )
    if not rows:
        raise KeyError(f"ensemble {entry.model_name!r} has no nodes")
    rows.sort(key=lambda r: (r.tree_id, r.node_id))
    pos = {(r.tree_id, r.node_id): i for i, r in enumerate(rows)}
    problems = check_nodes(rows, pos)
    if problems:
        raise ValueError(
            f"ensemble {entry.model_name!r} has {len(problems)} broken nodes, e.g. " + "; ".join(problems[:5])
        )
    n = len(rows)
    feature = np.full(n, -1, dtype=np.int64)
    threshold = np.zeros(n, dtype=np.float32)
    yes = np.arange(n, dtype=np.int64)
    no = np.arange(n, dtype=np.int64)
    missing = np.arange(n, dtype=np.int64)
    leaf_value = np.zeros(n, dtype=np.float64)
    is_leaf = np.zeros(n, dtype=bool)
    trees: dict[int, tuple[int, int]] = {}
    for i, r in enumerate(rows):
        if r.node_id == 0:
            trees[r.tree_id] = (i, r.class_index)
        if r.leaf_value is not None:
            is_leaf[i] = True
            leaf_value[i] = float(np.float32(r.leaf_value))
        else:
            feature[i] = r.feature_index
            threshold[i] = np.float32(r.threshold)
            yes[i] = pos[(r.tree_id, r.yes_node)]
            no[i] = pos[(r.tree_id, r.no_node)]
            missing[i] = pos[(r.tree_id, r.missing_node)]
    order = sorted(trees)
    root = np.array([trees[t][0] for t in order], dtype=np.int64)
    tree_class = np.array([trees[t][1] for t in order], dtype=np.int64)
    # Longest root-to-leaf path bounds the walk.
    depth, frontier = 0, set(root.tolist())
    while frontier:
        nxt = {int(c) for i in frontier if not is_leaf[i] for c in (yes[i], no[i], missing[i])}
        if not nxt:
            break
        depth += 1
        if depth > n:
            raise ValueError(f"ensemble {entry.model_name!r} has a cycle")
        frontier = nxt
    return Ensemble(
        entry.model_name,
        entry.class_labels,
        float(entry.base_score or 0.0),
        tree_class,
        root,
        feature,
        threshold,
        yes,
        no,
        missing,
        leaf_value,
        is_leaf,
        depth,
        np.array([r.tree_id for r in rows]),
        np.array([r.node_id for r in rows]),
    )


def check_nodes(rows, pos) -> list[str]:
    """Nodes that cannot be walked: a split missing its slot, threshold or a
    child, a child that does not exist, or a tree without a root."""
    problems = []
    roots = {r.tree_id for r in rows if r.node_id == 0}
    for r in rows:
        where = f"tree {r.tree_id} node {r.node_id}"
        if r.tree_id not in roots:
            problems.append(f"tree {r.tree_id} has no root")
            roots.add(r.tree_id)
        if r.leaf_value is not None:
            continue
        if r.feature_index is None or r.feature_index < 0 or r.threshold is None:
            problems.append(f"{where} is a split without a slot or threshold")
        for child in (r.yes_node, r.no_node, r.missing_node):
            if child is None or (r.tree_id, child) not in pos:
                problems.append(f"{where} points to a missing child")
                break
    return problems


WALK_CELLS = 4_000_000


def margins_numpy(ens: Ensemble, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Class margins for a (rows, width) float32 matrix; slots at or beyond a
    row's length are missing. Rows are walked in chunks so that at most about
    ``WALK_CELLS`` (row, tree) positions are held at once."""
    onehot = np.zeros((ens.num_trees, ens.num_class))
    onehot[np.arange(ens.num_trees), ens.tree_class] = 1.0
    step_rows = max(1, WALK_CELLS // max(ens.num_trees, 1))
    out = np.empty((x.shape[0], ens.num_class))
    for start in range(0, x.shape[0], step_rows):
        stop = min(start + step_rows, x.shape[0])
        out[start:stop] = ens.base_score + _leaf_values(ens, x[start:stop], lengths[start:stop]) @ onehot
    return out


def _leaf_values(ens: Ensemble, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    m = x.shape[0]
    node = np.broadcast_to(ens.root, (m, ens.num_trees)).copy()
    rows = np.arange(m)[:, None]
    width = x.shape[1]
    for _ in range(ens.depth):
        f = ens.feature[node]
        inside = (f >= 0) & (f < lengths[:, None]) & (f < width)
        v = np.where(inside, x[rows, np.where(inside, f, 0)], np.float32(np.nan))
        step = np.where(np.isnan(v), ens.missing[node], np.where(v < ens.threshold[node], ens.yes[node], ens.no[node]))
        node = np.where(ens.is_leaf[node], node, step)
    return ens.leaf_value[node]


def softmax(margins: np.ndarray) -> np.ndarray:
    z = margins - margins.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _score_batch(ens: Ensemble, vectors: pa.Array) -> pa.Array:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    n = len(vectors)
    valid = ~np.asarray(vectors.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    offsets = np.asarray(vectors.offsets.to_numpy(), dtype=np.int64)
    lengths_all = np.diff(offsets)
    flat = vectors.values.to_numpy(zero_copy_only=False).astype(np.float32)
    idx = np.flatnonzero(valid)
    lengths = lengths_all[idx]
    width = int(lengths.max()) if len(idx) else 0
    x = np.full((len(idx), max(width, 1)), np.nan, dtype=np.float32)
    if len(idx) and width:
        starts = offsets[:-1][idx]
        row_of = np.repeat(np.arange(len(idx)), lengths)
        col_of = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        x[row_of, col_of] = flat[np.repeat(starts, lengths) + col_of]
    probs = softmax(margins_numpy(ens, x, lengths)) if len(idx) else np.zeros((0, ens.num_class))
    out = np.zeros((n, ens.num_class))
    out[idx] = probs
    list_offsets = pa.array(np.arange(n + 1, dtype=np.int32) * ens.num_class)
    values = pa.array(out.ravel(), type=pa.float64())
    mask = pa.array(~valid)
    return pa.ListArray.from_arrays(list_offsets, values, mask=mask)


def _score_sparse_batch(ens: Ensemble, parsed: pa.Array) -> pa.Array:
    from leafline.functions.arrow_vectors import sparse_entries

    valid, sizes, rows, slots, values = sparse_entries(parsed)
    n = len(valid)
    idx = np.flatnonzero(valid)
    width = int(ens.feature.max()) + 1 if ens.feature.size else 1
    x = np.zeros((len(idx), max(width, 1)), dtype=np.float32)
    where = np.full(n, -1, dtype=np.int64)
    where[idx] = np.arange(len(idx))
    keep = slots < width
    x[where[rows[keep]], slots[keep]] = values[keep].astype(np.float32)
    probs = softmax(margins_numpy(ens, x, sizes[idx])) if len(idx) else np.zeros((0, ens.num_class))
    out = np.zeros((n, ens.num_class))
    out[idx] = probs
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * ens.num_class)
    return pa.ListArray.from_arrays(offsets, pa.array(out.ravel(), type=pa.float64()), mask=pa.array(~valid))


def probabilities(spark: SparkSession, ens: Ensemble, vector: Column | str, sparse: bool = False) -> Column:
    """``array<double>`` class probabilities; null stays null.

    ``vector`` is a dense ``array<double>``, or with ``sparse`` the parsed pairs
    of sparse vector text (``array<array<double>>``, header first), which the
    scorer expands itself. Null rows cost almost nothing, so the Column can be
    fed ``when(routed_here, vector)`` to score one leaf's rows in a shared scan.
    """
    shared = spark.sparkContext.broadcast(ens)

    if sparse:

        @F.arrow_udf("array<double>")
        def score(vectors: pa.Array) -> pa.Array:
            return _score_sparse_batch(shared.value, vectors)

    else:

        @F.arrow_udf("array<double>")
        def score(vectors: pa.Array) -> pa.Array:
            return _score_batch(shared.value, vectors)

    return score(F.col(vector) if isinstance(vector, str) else vector)


def _tree_column(ens: Ensemble, t: int, vector: Column) -> Column:
    def build(i: int) -> Column:
        if ens.is_leaf[i]:
            return F.lit(float(ens.leaf_value[i]))
        v = F.get(vector, int(ens.feature[i])).cast("float")
        return (
            F.when(v.isNull() | F.isnan(v), build(int(ens.missing[i])))
            .when(v < F.lit(float(ens.threshold[i])).cast("float"), build(int(ens.yes[i])))
            .otherwise(build(int(ens.no[i])))
        )

    return build(int(ens.root[t]))


def probability_columns(ens: Ensemble, vector: Column | str) -> Column:
    """The same probabilities as :func:`probabilities`, as pure Column expressions."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    margins = []
    for c in range(ens.num_class):
        total = F.lit(ens.base_score)
        for t in np.flatnonzero(ens.tree_class == c):
            total = total + _tree_column(ens, int(t), vector)
        margins.append(total)
    top = F.greatest(*margins)
    exps = [F.exp(m - top) for m in margins]
    denom = exps[0]
    for e in exps[1:]:
        denom = denom + e
    return F.when(vector.isNotNull(), F.array(*[e / denom for e in exps]))


def top_class(probs: Column) -> tuple[Column, Column]:
    """Index of the most probable class (lowest on ties) and its probability."""
    best = F.array_max(probs)
    return (F.array_position(probs, best) - 1).cast("int"), best


def label_of(ens: Ensemble, index: Column) -> Column:
    labels = F.array(*[F.lit(x) for x in ens.class_labels])
    return F.get(labels, index)
