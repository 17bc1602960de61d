from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from leafline.operators import explanation as e
from leafline.operators.ensemble import Ensemble
from leafline.operators.scoring import app_model_labels


def small_ensemble():
    """Two made-up trees over three slots; the first tests slot 0 twice."""
    feature = np.array([0, 1, 0, -1, -1, -1, -1, 2, -1, -1])
    yes = np.array([1, 3, 5, 3, 4, 5, 6, 8, 8, 9])
    no = np.array([2, 4, 6, 3, 4, 5, 6, 9, 8, 9])
    leaf = np.array([0, 0, 0, 1.0, -2.0, 0.5, 3.0, 0, 0.25, -1.0])
    threshold = np.array([0.5, 0.5, 1.5, 0, 0, 0, 0, 0.5, 0, 0], np.float32)
    return Ensemble("toy", ("a",), 0.5, np.array([0, 0]), np.array([0, 7]), feature, threshold, yes, no, no, leaf, feature < 0, 2, np.zeros(10), np.zeros(10))


def test_contributions_are_the_mean_over_all_orders():
    ensemble, rng = small_ensemble(), np.random.default_rng(1)
    x = rng.integers(0, 3, (40, 3)).astype(np.float32)
    lengths = rng.integers(1, 4, 40)
    taken = e.children(ensemble, x, lengths)
    seen = e.visits(ensemble, taken)
    _, margin, base, added = e.explain_rows(ensemble, e.leaf_tables(ensemble, seen), x, lengths, 3)
    assert base + added.sum(1) == pytest.approx(margin)

    def expected(row, known, node):
        if ensemble.is_leaf[node]:
            return ensemble.leaf_value[node]
        if ensemble.feature[node] in known:
            return expected(row, known, taken[row, node])
        yes, no = ensemble.yes[node], ensemble.no[node]
        share = seen[yes] / (seen[yes] + seen[no])
        return share * expected(row, known, yes) + (1 - share) * expected(row, known, no)

    def score(row, known):
        return sum(expected(row, known, root) for root in ensemble.root)

    for row in range(40):
        for slot in range(3):
            steps = [score(row, order[:order.index(slot) + 1]) - score(row, order[:order.index(slot)]) for order in permutations(range(3))]
            assert added[row, slot] == pytest.approx(np.mean(steps))


def test_rows_are_compared_only_in_trees_of_their_own_class(monkeypatch):
    ensemble = replace(small_ensemble(), class_labels=("a", "b"), tree_class=np.array([0, 1]))
    x = np.array([[0, 0, 0], [0, 1, 1], [2, 0, 1], [2, 0, 1], [np.nan, np.nan, np.nan], [0, 0, 0]], np.float32)
    lengths = np.array([3, 3, 3, 3, 3, 0])  # repeated, unknown and empty rows too
    tables = e.leaf_tables(ensemble, e.visits(ensemble, e.children(ensemble, x, lengths)))
    compared, children = [], e.children

    def counted(*args):
        compared.append(children(*args))
        return compared[-1]

    monkeypatch.setattr(e, "children", counted)
    best, margin, base, added = e.explain_rows(ensemble, tables, x, lengths, 3)
    assert set(best) == {0, 1}
    assert base + added.sum(1) == pytest.approx(margin)
    assert (added[2] == added[3]).all() and not added[best == 0, 2].any() and not added[best == 1, :2].any()
    assert sum(c.size for c in compared) == 3 * (best == 0).sum() + (best == 1).sum()


def test_app_labels_add_up(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = e.explained_app_labels(spark, base).collect()
    assert sorted((r.id, r.featureValue) for r in rows) == sorted((r.id, r.featureValue) for r in app_model_labels(spark, base).collect())
    for r in rows:
        assert len(r.contributions) == 205 and r.base + sum(r.contributions) == pytest.approx(r.margin, abs=1e-6)
