import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leafline.operators.ensemble import load_ensemble, probabilities, probability_columns
from leafline.operators.pmml import PmmlError, class_probabilities, probability_of, read_pmml
from leafline.plans.catalog import CatalogEntry

NODES = "model_name string, tree_id int, class_index int, node_id int, feature_index int, threshold float, " \
        "yes_node int, no_node int, missing_node int, leaf_value float"


def small_ensemble(spark):
    """Two classes, three trees, written by hand; node rows repeat (copies)."""
    rows = [
        ("m", 0, 0, 0, 0, 0.5, 1, 2, 2, None), ("m", 0, 0, 1, None, None, None, None, None, 1.0),
        ("m", 0, 0, 2, 1, 0.7, 3, 4, 3, None), ("m", 0, 0, 3, None, None, None, None, None, -0.5),
        ("m", 0, 0, 4, None, None, None, None, None, 0.25),
        ("m", 1, 1, 0, 2, 1.5, 1, 2, 1, None), ("m", 1, 1, 1, None, None, None, None, None, 0.75),
        ("m", 1, 1, 2, None, None, None, None, None, -1.0),
        ("m", 2, 0, 0, None, None, None, None, None, 0.125),
        ("m", 2, 0, 0, None, None, None, None, None, 0.125),
    ]
    entry = CatalogEntry("m", "xgboost", ("yes", "no"), 3, False, 0.5, None)
    return load_ensemble(spark.createDataFrame(rows, NODES), entry)


def brute(x):
    def at(i):
        return x[i] if i < len(x) and x[i] is not None and not math.isnan(x[i]) else None
    f32 = lambda v: float(np.float32(v))
    m0 = 0.5 + 0.125
    v0, v1 = at(0), at(1)
    if v0 is not None and f32(v0) < f32(0.5):
        m0 += 1.0
    else:
        m0 += -0.5 if (v1 is None or f32(v1) < f32(0.7)) else 0.25
    v2 = at(2)
    m1 = 0.5 + (0.75 if (v2 is None or f32(v2) < f32(1.5)) else -1.0)
    e0, e1 = math.exp(m0 - max(m0, m1)), math.exp(m1 - max(m0, m1))
    return [e0 / (e0 + e1), e1 / (e0 + e1)]


VECTORS = [[0.1, 0.0, 2.0], [0.9, 0.7, 1.0], [0.9, 0.69, 1.5], [float("nan"), 0.8, 0.0], [0.6], [], None, [0.7, 0.7, 0.7, 9.0]]


def test_ensemble_strategies_agree_with_a_brute_force_walk(spark):
    ens = small_ensemble(spark)
    assert ens.num_trees == 3 and ens.depth == 2
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VECTORS)], "i int, v array<double>")
    out = df.select("i", probabilities(spark, ens, "v").alias("a"), probability_columns(ens, "v").alias("b")).collect()
    for r in out:
        v = VECTORS[r.i]
        if v is None:
            assert r.a is None and r.b is None
            continue
        expect = brute(v)
        assert r.a == pytest.approx(expect, rel=1e-12)
        assert r.b == pytest.approx(expect, rel=1e-12)
        assert sum(r.a) == pytest.approx(1.0)


def test_sparse_input_scores_like_dense(spark):
    ens = small_ensemble(spark)
    texts = [("[[-1,3],[0,0.1],[2,2.0]]", [0.1, 0.0, 2.0]), ("[[-1,1],[0,0.6]]", [0.6]), ("[[-1,3],[2,1.0],[2,1.6]]", [0.0, 0.0, 1.6])]
    df = spark.createDataFrame(texts, "t string, d array<double>")
    parsed = F.from_json("t", "array<array<double>>")
    out = df.select(probabilities(spark, ens, parsed, sparse=True).alias("s"), probabilities(spark, ens, "d").alias("d")).collect()
    for r in out:
        assert r.s == pytest.approx(r.d, rel=1e-12)


# A made-up logistic model for the test.
PMML = """<PMML xmlns="http://www.dmg.org/PMML-4_4" version="4.4"><DataDictionary/>
<RegressionModel functionName="classification" normalizationMethod="logit">
<MiningSchema><MiningField name="y" usageType="target"/><MiningField name="a" missingValueReplacement="2"/>
<MiningField name="b"/></MiningSchema>
<RegressionTable targetCategory="1" intercept="-1.5"><NumericPredictor name="a" coefficient="0.5"/>
<NumericPredictor name="b" coefficient="-2"/></RegressionTable>
<RegressionTable targetCategory="0" intercept="0"/></RegressionModel></PMML>"""


def test_pmml_logistic_regression(spark):
    model = read_pmml(PMML)
    df = spark.createDataFrame([(1.0, 0.5), (None, 1.0), (3.0, None)], "a double, b double")
    out = df.select(probability_of(model, "1").alias("p"), class_probabilities(model, ["0", "1"]).alias("ps")).collect()
    sig = lambda z: 1 / (1 + math.exp(-z))
    assert out[0].p == pytest.approx(sig(-1.5 + 0.5 - 1.0))
    assert out[1].p == pytest.approx(sig(-1.5 + 1.0 - 2.0))
    assert out[2].p is None
    assert out[0].ps == pytest.approx([1 - out[0].p, out[0].p])


def test_pmml_other_models_are_refused():
    with pytest.raises(PmmlError, match="NeuralNetwork"):
        read_pmml('<PMML xmlns="http://www.dmg.org/PMML-4_4"><NeuralNetwork functionName="classification"/></PMML>')
    with pytest.raises(PmmlError, match="TreeModel"):
        read_pmml('<PMML xmlns="http://www.dmg.org/PMML-4_4"><TreeModel functionName="classification"/></PMML>')


def test_saved_pipeline_as_a_fallback_leaf(spark):
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    from leafline.operators.training import fit_age_model, load_pipeline_leaf
    from leafline.plans.labeling import custom_leaf_records
    from leafline.plans.spec import Branch, FieldLeaf, Spec
    from leafline.workspace import fresh_dir

    # Made-up examples: slot 0 set means group "1", slot 1 set means group "2".
    rows = [(i, "1" if i % 2 else "2", [1.0, 0.0] if i % 2 else [0.0, 1.0]) for i in range(40)]
    examples = spark.createDataFrame(rows, "userid long, label string, d array<double>").select(
        "userid", "label", array_to_vector("d").alias("features")
    )
    path = fresh_dir(spark, "pipeline")
    fit_age_model(examples).write().save(path)
    leaf = load_pipeline_leaf(path, "vector")
    spec = Spec("s", ("id", "a", "vector"), ("t", "m"), ("t", "m"), Branch("a != null", FieldLeaf("a", 1.0), leaf))
    packs = spark.createDataFrame(
        [("x", None, "[[-1,2],[0,1]]"), ("y", None, "[[-1,2],[1,1]]"), ("z", None, "oops"), ("w", "5", "[[-1,2],[0,1]]")],
        "id string, a string, vector string",
    )
    got = {r.id: (r.featureValue, r.source) for r in custom_leaf_records(packs, spec)[0].collect()}
    assert got == {"x": ("1.0", "vector"), "y": ("2.0", "vector")}


def test_broken_ensembles_are_refused(spark):
    rows = [
        ("m", 0, 0, 0, 0, 0.5, 1, None, 1, None),
        ("m", 0, 0, 1, None, None, None, None, None, 1.0),
        ("m", 1, 0, 3, None, None, None, None, None, 1.0),
    ]
    entry = CatalogEntry("m", "xgboost", ("a", "b"), 3, False, 0.5, None)
    with pytest.raises(ValueError, match="broken nodes"):
        load_ensemble(spark.createDataFrame(rows, NODES), entry)


def test_a_large_random_ensemble_scores_in_batches(spark):
    """1,800 random depth-4 trees over 64 slots: the vectorized walk runs and
    agrees with a per-row walk on a sample."""
    rng = np.random.default_rng(3)
    rows = []
    for t in range(1800):
        for node in range(15):
            rows.append(("big", t, t % 9, node, int(rng.integers(0, 64)), float(rng.random()),
                         2 * node + 1, 2 * node + 2, int(2 * node + 1 + rng.integers(0, 2)), None))
        for node in range(15, 31):
            rows.append(("big", t, t % 9, node, None, None, None, None, None, float(rng.normal())))
    entry = CatalogEntry("big", "xgboost", tuple(str(i) for i in range(9)), 64, False, 0.5, None)
    ens = load_ensemble(spark.createDataFrame(rows, NODES), entry)
    vectors = [[float(x) if rng.random() > 0.05 else float("nan") for x in rng.random(64)] for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "i int, v array<double>")
    out = {r.i: r.p for r in df.select("i", probabilities(spark, ens, "v").alias("p")).collect()}
    nodes = {(r[1], r[3]): r for r in rows}
    for i in range(0, 2000, 97):
        margins = [0.5] * 9
        for t in range(1800):
            n = 0
            while nodes[(t, n)][9] is None:
                _, _, _, _, f, thr, y, no, mi, _ = nodes[(t, n)]
                v = np.float32(vectors[i][f])
                n = mi if np.isnan(v) else (y if v < np.float32(thr) else no)
            margins[t % 9] += float(np.float32(nodes[(t, n)][9]))
        e = np.exp(np.array(margins) - max(margins))
        assert out[i] == pytest.approx(list(e / e.sum()), rel=1e-9)
