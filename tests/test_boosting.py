import numpy as np
import pytest

from leafline.operators import boosting as b
from leafline.operators.ensemble import load_ensemble, margins_numpy
from leafline.plans.catalog import load_catalog
from leafline.workspace import fresh_dir


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up examples: the label follows from three of twelve slots, one of them below zero at times."""
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(900, 12)) * (rng.random((900, 12)) < 0.6)).astype(np.float32)
    label = np.where(x[:, 0] > 0.3, "b", np.where(x[:, 3] < -0.2, "c", np.where(x[:, 7] > 0, "a", "b")))
    rows = [(str(y), [int(i) for i in np.flatnonzero(v)], [float(w) for w in v[v != 0]]) for v, y in zip(x, label)]
    return spark.createDataFrame(rows, b.EXAMPLE).repartition(3), x, label


def test_trained_trees_predict_and_read_like_any_ensemble(spark, made_up):
    examples, x, label = made_up
    folder = fresh_dir(spark, "candidate-models")
    settings = b.Settings(rounds=6, depth=3, rate=0.8, written_every=4)
    nodes = b.train_and_save("toy", examples, examples, 12, True, folder, settings)
    entry = load_catalog(spark.read.parquet(f"{folder}/model_catalog"))["toy"]
    counts = {y: int((label == y).sum()) for y in "abc"}
    assert list(entry.class_labels) == sorted(counts, key=lambda y: (-counts[y], y))
    ensemble = load_ensemble(spark.read.parquet(f"{folder}/ensemble_nodes"), entry)
    assert ensemble.num_trees == 18 and nodes.count() == len(ensemble.node_ids)
    margins = margins_numpy(ensemble, x, np.full(len(x), 12))
    right = np.array(entry.class_labels)[margins.argmax(1)] == label
    report = spark.read.parquet(f"{folder}/model_accuracy").first()
    assert right.mean() > 0.95 and report.right_rows == right.sum() and report.held_out_rows == len(x)


def test_first_split_has_the_greatest_gain(made_up):
    examples, x, label = made_up
    labels, rounds = b.train_ensemble(examples, b.Settings(rounds=1, depth=1))
    cuts = b.find_cuts(examples, 16)
    for k, tree in enumerate(rounds[0]):
        g, h = 1 / 3 - (label == labels[k]), np.full(len(x), 2 * (1 / 3) * (2 / 3))

        def part(rows):
            return g[rows].sum() ** 2 / (h[rows].sum() + 1)

        gains = {(int(slot), float(t)): part(x[:, slot] < t) + part(x[:, slot] >= t) for i, slot in enumerate(cuts.slots) for t in cuts.of(i)}
        slot, threshold, _, _ = tree.split[0]
        assert gains[slot, threshold] == pytest.approx(max(gains.values()))


def test_no_examples(spark):
    with pytest.raises(ValueError):
        b.train_ensemble(spark.createDataFrame([], b.EXAMPLE))
