"""Train boosted multiclass tree ensembles, in the form that the scorer reads.

Spark ML grows boosted trees for two classes only. Here each round adds one tree
per class, and all of them grow level by level: one pass over the examples sums
the gradients of every open node by slot and bin, and the best split of each
node follows from those sums. An example is a label and its non-zero slots, so
wide vectors cost what they hold; what a slot's zeros add is the rest of its node.

Only trees reach the driver. Scores so far are kept with the examples and written
every few rounds, which also cuts the lineage.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.packing import split_packed
from leafline.functions.vectors import with_dense_vector, with_sparse_vector
from leafline.operators.packs import AGE_VALUES, INCOME_SPEC
from leafline.operators.rows import keep_rows
from leafline.plans.catalog import collect_bounded, load_spec
from leafline.sources.tables import packs_of_model, read_table
from leafline.workspace import fresh_dir

log = logging.getLogger(__name__)

BASE_SCORE = 0.5
NODE_COLUMNS = ("model_name string, tree_id int, class_index int, node_id int, feature_index int, threshold float, "
                "yes_node int, no_node int, missing_node int, leaf_value float")
EXAMPLE = "label string, slots array<int>, values array<float>"
MAX_CLASSES = 1000
SPEND_SLOTS = 12


@dataclass(frozen=True)
class Settings:
    """How an ensemble grows; ``bins`` bounds the different thresholds of a slot."""

    rounds: int = 30
    depth: int = 2
    rate: float = 0.5
    bins: int = 16
    penalty: float = 1.0
    least_gain: float = 1e-6
    #: Rounds after which the scores so far are written.
    written_every: int = 10


@dataclass
class Cuts:
    """Thresholds of each slot, ascending; bin ``b`` of a slot holds the values from its cut ``b - 1`` up to its cut ``b``."""

    slots: np.ndarray  # sorted slots that vary
    starts: np.ndarray  # first cell of each slot, and the number of cells
    values: np.ndarray  # cuts by slot; a slot with n cuts has n + 1 cells

    def cells(self, slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The cell of each value, -1 for slots without cuts."""
        at = np.minimum(np.searchsorted(self.slots, slots), max(len(self.slots) - 1, 0))
        known = self.slots[at] == slots if len(self.slots) else np.zeros(len(slots), bool)
        out = np.full(len(slots), -1, np.int64)
        for k in np.unique(at[known]):
            rows = np.flatnonzero(known & (at == k))
            out[rows] = self.starts[k] + np.searchsorted(self.of(k), values[rows], "right")
        return out

    def of(self, k: int) -> np.ndarray:
        return self.values[self.starts[k] - k:self.starts[k + 1] - k - 1]


def find_cuts(examples: DataFrame, bins: int) -> Cuts:
    """Approximate quantiles of each slot's non-zero values, and a cut between negative values and zero."""
    cells = examples.select(F.explode(F.arrays_zip("slots", "values")).alias("c")).select("c.slots", F.col("c.values").alias("value"))
    steps = F.array(*[F.lit(k / (bins - 1)) for k in range(bins - 1)])
    found = cells.groupBy("slots").agg(F.percentile_approx("value", steps, 1000).alias("cuts"), F.min("value").alias("least")).orderBy("slots").collect()
    # One row for each slot: as many numbers as a single dense example has.
    per_slot = [np.unique(np.array(r.cuts + [0.0] * (r.least < 0), np.float32)) for r in found]
    sizes = np.array([len(c) + 1 for c in per_slot], np.int64)
    return Cuts(np.array([r.slots for r in found], np.int64), np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(per_slot or [np.zeros(0, np.float32)]))


@dataclass
class Tree:
    """A growing tree: nodes in order of creation, splits pointing to their children."""

    split: list[tuple[int, float, int, int] | None]  # slot, threshold, yes, no
    value: list[float]

    def place(self, node: np.ndarray, read) -> np.ndarray:
        """Where examples that stand at ``node`` go; ``read(slot)`` gives a slot's value of each example."""
        for k, split in enumerate(self.split):
            if split is not None and (here := node == k).any():
                node = np.where(here, np.where(read(split[0]) < np.float32(split[1]), split[2], split[3]), node)
        return node


def _examples(batch: pa.RecordBatch, classes: int):
    """Labels, scores, and the row, slot and value of each non-zero entry."""
    slots = batch.column("slots")
    rows = np.repeat(np.arange(batch.num_rows), np.diff(slots.offsets.to_numpy()))
    scores = batch.column("scores").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, classes)
    return batch.column("class_index").to_numpy(), scores, rows, slots.flatten().to_numpy(), batch.column("values").flatten().to_numpy()


def _reader(n: int, rows: np.ndarray, slots: np.ndarray, values: np.ndarray):
    order = np.argsort(slots, kind="stable")
    ordered = slots[order]

    def read(slot: int) -> np.ndarray:
        out = np.zeros(n, np.float32)
        own = order[np.searchsorted(ordered, slot):np.searchsorted(ordered, slot, "right")]
        out[rows[own]] = values[own]
        return out

    return read


def _add_trees(scores: np.ndarray, rounds: list[list[Tree]], read) -> np.ndarray:
    scores = scores.copy()
    for trees in rounds:
        for k, tree in enumerate(trees):
            scores[:, k] += np.array(tree.value)[tree.place(np.zeros(len(scores), np.int64), read)]
    return scores


def _gradient_sums(classes: int, done: list[list[Tree]], growing: list[Tree], cuts: Cuts):
    """A mapper from examples to ``class, node, cell, g, h``: sums over a task's examples; cell -1 is the whole node."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = int(cuts.starts[-1]) + 1
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            label, scores, rows, slots, values = _examples(batch, classes)
            read = _reader(len(label), rows, slots, values)
            scores = _add_trees(scores, done, read)
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            cell = cuts.cells(slots, values)
            rows, cell = rows[cell >= 0], cell[cell >= 0]
            for k, tree in enumerate(growing):
                node = tree.place(np.zeros(len(label), np.int64), read)
                g, h = chance[:, k] - (label == k), np.maximum(2 * chance[:, k] * (1 - chance[:, k]), 1e-16)
                keys = np.concatenate([node * cells, node[rows] * cells + cell + 1])
                size = len(tree.value) * cells
                part = np.stack([np.bincount(keys, np.concatenate([x, x[rows]]), size) for x in (g, h)])
                total[k] = total.get(k, 0) + part
        for k, part in total.items():
            found = np.flatnonzero(part[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), k, np.int32)), pa.array((found // cells).astype(np.int32)), pa.array(found % cells - 1), pa.array(part[0][found]), pa.array(part[1][found])],
                names=["class", "node", "cell", "g", "h"])

    return sums


def _best_split(cuts: Cuts, settings: Settings):
    """A mapper from the summed cells of one node to its totals and best split (slot null if none gains)."""

    def best(sums: pd.DataFrame) -> pd.DataFrame:
        g, h = np.zeros((2, int(cuts.starts[-1]) + 1))
        g[sums["cell"] + 1], h[sums["cell"] + 1] = sums["g"], sums["h"]
        (all_g, all_h), (g, h) = (g[0], h[0]), (g[1:], h[1:])
        out = {"class": sums["class"].iloc[0], "node": sums["node"].iloc[0], "g": all_g, "h": all_h, "slot": None, "threshold": None, "yes_g": None, "yes_h": None}
        gain = settings.least_gain
        for k, slot in enumerate(cuts.slots):
            a, b = cuts.starts[k], cuts.starts[k + 1]
            own_g, own_h = g[a:b].copy(), h[a:b].copy()
            zero = np.searchsorted(cuts.of(k), 0.0, "right")
            own_g[zero] += all_g - own_g.sum()
            own_h[zero] += all_h - own_h.sum()
            left_g, left_h = np.cumsum(own_g)[:-1], np.cumsum(own_h)[:-1]
            right_g, right_h = all_g - left_g, all_h - left_h
            gains = left_g ** 2 / (left_h + settings.penalty) + right_g ** 2 / (right_h + settings.penalty) - all_g ** 2 / (all_h + settings.penalty)
            gains[(left_h < 1e-3) | (right_h < 1e-3)] = 0
            if len(gains) and gains.max() > gain:
                at = int(gains.argmax())
                gain = gains[at]
                out |= {"slot": int(slot), "threshold": float(cuts.of(k)[at]), "yes_g": left_g[at], "yes_h": left_h[at]}
        return pd.DataFrame([out])

    return best


def _grow_round(examples: DataFrame, classes: int, done: list[list[Tree]], cuts: Cuts, settings: Settings) -> list[Tree]:
    """One new tree for each class."""
    trees = [Tree([None], [0.0]) for _ in range(classes)]

    def value(g: float, h: float) -> float:
        return float(np.float32(-settings.rate * g / (h + settings.penalty)))

    open_nodes = {(k, 0) for k in range(classes)}
    for _ in range(settings.depth):
        sums = examples.mapInArrow(_gradient_sums(classes, done, trees, cuts), "class int, node int, cell long, g double, h double")
        # Dealt by node once, for the sums of its cells and for its best split.
        cells = sums.repartition("class", "node").groupBy("class", "node", "cell").agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
        splits = cells.groupBy("class", "node").applyInPandas(
            _best_split(cuts, settings), "class int, node int, g double, h double, slot int, threshold float, yes_g double, yes_h double").collect()
        fresh = set()
        for r in sorted(splits, key=lambda r: (r["class"], r.node)):
            if (r["class"], r.node) in open_nodes:
                tree = trees[r["class"]]
                tree.value[r.node] = value(r.g, r.h)
                if r.slot is not None:
                    yes = len(tree.value)
                    tree.split[r.node] = (r.slot, r.threshold, yes, yes + 1)
                    tree.split += [None, None]
                    tree.value += [value(r.yes_g, r.yes_h), value(r.g - r.yes_g, r.h - r.yes_h)]
                    fresh |= {(r["class"], yes), (r["class"], yes + 1)}
        open_nodes = fresh
        if not open_nodes:
            break
    return trees


def train_ensemble(examples: DataFrame, settings: Settings = Settings()) -> tuple[list[str], list[list[Tree]]]:
    """Class labels by descending frequency (ties by text), and the trees of each round, one per class.

    ``examples`` holds ``label, slots, values``: the non-zero slots of a vector, each once, ascending.
    """
    spark = examples.sparkSession
    counts = collect_bounded(examples.groupBy("label").agg(F.count("*").alias("n")), MAX_CLASSES, "the class labels")
    labels = [r.label for r in sorted(counts, key=lambda r: (-r.n, r.label))]
    if not labels:
        raise ValueError("there are no examples to train on")
    index = F.array_position(F.array(*map(F.lit, labels)), F.col("label")).cast("int") - 1
    kind = "class_index int, slots array<int>, values array<float>, scores array<double>"

    def written(rows: DataFrame) -> DataFrame:
        path = fresh_dir(spark, "boosting")
        rows.write.parquet(path)
        return spark.read.schema(kind).parquet(path)

    rows = written(examples.select(index.alias("class_index"), "slots", "values", F.array_repeat(F.lit(BASE_SCORE), len(labels)).alias("scores")))
    cuts = find_cuts(rows, settings.bins)
    rounds: list[list[Tree]] = []
    recent: list[list[Tree]] = []
    for _ in range(settings.rounds):
        recent.append(_grow_round(rows, len(labels), recent, cuts, settings))
        rounds.append(recent[-1])
        if len(recent) == settings.written_every and len(rounds) < settings.rounds:
            rows, recent = written(rows.mapInArrow(_scored(len(labels), recent), kind)), []
    return labels, rounds


def _scored(classes: int, trees: list[list[Tree]]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores, rows, slots, values = _examples(batch, classes)
            scores = _add_trees(scores, trees, _reader(len(scores), rows, slots, values))
            offsets = pa.array(np.arange(len(scores) + 1, dtype=np.int32) * classes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.ListArray.from_arrays(offsets, pa.array(scores.ravel()))], names=batch.schema.names)

    return score


def node_rows(name: str, rounds: list[list[Tree]]) -> list[tuple]:
    """The trees as node rows; a missing value goes where zero goes."""
    rows = []
    for tree_id, (k, tree) in enumerate((k, tree) for trees in rounds for k, tree in enumerate(trees)):
        for node, (split, value) in enumerate(zip(tree.split, tree.value)):
            if split is None:
                rows.append((name, tree_id, k, node, None, None, None, None, None, value))
            else:
                slot, threshold, yes, no = split
                rows.append((name, tree_id, k, node, slot, threshold, yes, no, yes if 0 < threshold else no, None))
    return rows


def predicted_label(examples: DataFrame, labels: list[str], rounds: list[list[Tree]]) -> DataFrame:
    """``examples`` with the most probable label as ``predicted``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slots")
            rows = np.repeat(np.arange(batch.num_rows), np.diff(slots.offsets.to_numpy()))
            read = _reader(batch.num_rows, rows, slots.flatten().to_numpy(), batch.column("values").flatten().to_numpy())
            best = _add_trees(np.zeros((batch.num_rows, len(labels))), rounds, read).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels).take(pa.array(best))], names=[*batch.schema.names, "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in examples.schema.fields)
    return examples.mapInArrow(predict, f"{fields}, predicted string")


def _sparse_example(dense: str) -> list:
    """Non-zero slots and their values as 32-bit floats."""
    pairs = F.filter(F.transform(dense, lambda v, i: F.struct(i.alias("i"), v.cast("float").alias("v"))), lambda p: p["v"] != 0)
    return [F.transform(pairs, lambda p: p["i"]).alias("slots"), F.transform(pairs, lambda p: p["v"]).alias("values")]


def age_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """``userid, label, slots, values``: app vectors of users whose trusted age group is known.

    Vectors stay sparse: the last pair of a slot counts, and no dense form is made.
    """
    rows = read_table(spark, base_dir, "age_sources").where(F.col("jr_age").isin(*AGE_VALUES)).select("userid", F.col("jr_age").alias("label"), "vector")
    rows = keep_rows(with_sparse_vector(rows, "vector", ok="_ok", dense=None, pairs="_pairs"), F.col("_ok"), ["userid", "label", "_pairs"])

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from leafline.functions.arrow_vectors import sparse_entries

        for batch in batches:
            _, _, row, slots, values = sparse_entries(batch.column("_pairs"))
            values = values.astype(np.float32)
            kept = values != 0
            order = np.lexsort((slots[kept], row[kept]))
            offsets = pa.array(np.searchsorted(row[kept][order], np.arange(batch.num_rows + 1)).astype(np.int32))
            parts = [pa.ListArray.from_arrays(offsets, pa.array(x[kept][order])) for x in (slots.astype(np.int32), values)]
            yield pa.RecordBatch.from_arrays([batch.column("userid"), batch.column("label"), *parts], names=["userid", "label", "slots", "values"])

    return rows.mapInArrow(tidy, f"userid long, {EXAMPLE}")


def income_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """``dt, label, slots, values``: spend vectors of income packs whose first source has a clean band."""
    fields = load_spec(read_table(spark, base_dir, "rule_specs"), INCOME_SPEC).fields
    parts = split_packed("features_str")
    rows = packs_of_model(read_table(spark, base_dir, "feature_packs"), "income_level").where(F.size(parts) == len(fields))
    rows = rows.select("dt", F.get(parts, 0).alias("label"), F.get(parts, 2).alias("vector")).where(F.col("label").isin(*"01234"))
    rows = keep_rows(with_dense_vector(rows, "vector", SPEND_SLOTS, ok="_ok", dense="_dense"), F.col("_ok"), ["dt", "label", "_dense"])
    return rows.select("dt", "label", *_sparse_example("_dense"))


def train_and_save(name: str, training: DataFrame, held_out: DataFrame, slots: int, sparse: bool, folder: str, settings: Settings = Settings()) -> DataFrame:
    """Train a model, measure it on ``held_out`` and append it to the candidate models in ``folder``.

    ``ensemble_nodes`` and ``model_catalog`` there have the columns of the live
    tables, which stay as they are; ``model_accuracy`` gets the report. Returns the nodes.
    """
    spark = training.sparkSession
    labels, rounds = train_ensemble(training, settings)
    tried, right = predicted_label(held_out, labels, rounds).agg(F.count("*"), F.count_if(F.col("predicted") == F.col("label"))).first()
    accuracy = right / tried if tried else None
    log.info("model %s is right for %d of %d held-out rows", name, right, tried)
    nodes = spark.createDataFrame(node_rows(name, rounds), NODE_COLUMNS)
    nodes.write.mode("append").parquet(f"{folder}/ensemble_nodes")
    entry = (name, "xgboost", labels, slots, sparse, BASE_SCORE, None)
    catalog = spark.createDataFrame([entry], "model_name string, kind string, class_labels array<string>, num_features int, sparse boolean, base_score double, document string")
    catalog.withColumn("updated_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/model_catalog")
    report = (name, json.dumps(vars(settings)), tried, right, accuracy)
    spark.createDataFrame([report], "model_name string, settings string, held_out_rows long, right_rows long, accuracy double").write.mode("append").parquet(f"{folder}/model_accuracy")
    return nodes


def boosted_models(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Train the age and income models that label jobs fall back on; return the nodes of both.

    Users whose id is a multiple of 5 and the packs of the last day are held out.
    ``folder`` takes the candidate models (see :func:`train_and_save`), by default a new one.
    """
    folder = folder or fresh_dir(spark, "candidate-models")
    age, income = age_examples(spark, base_dir), income_examples(spark, base_dir)
    width = age.agg(F.max(F.element_at("slots", -1))).first()[0]
    held, last_day = F.col("userid") % 5 == 0, F.col("dt") == "20260307"
    # Small jobs follow each other, so the two models share the cluster well.
    with ThreadPoolExecutor(2) as pool:
        first = pool.submit(train_and_save, "boosted_age", age.where(~held), age.where(held), (width or 0) + 1, True, folder)
        second = pool.submit(train_and_save, "boosted_income", income.where(~last_day), income.where(last_day), SPEND_SLOTS, False, folder)
        return first.result().unionByName(second.result())
