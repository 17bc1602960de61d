import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.operators import confidence as c


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(0, 6)), min_size=1, max_size=5))
def test_curve_is_the_closest_that_never_falls(pairs):
    counts = [(k, n, min(n, right)) for k, (n, right) in enumerate(pairs)]
    curve = [v for _, v in c.rising_curve(counts)]
    assert curve == sorted(curve)

    def error(values):
        return sum(right * (v - 1) ** 2 + (n - right) * v ** 2 for v, (_, n, right) in zip(values, counts))

    # The best curve is made of runs that share the mean of their examples.
    means = sorted({sum(r for _, _, r in counts[a:b]) / sum(n for _, n, _ in counts[a:b]) for a in range(len(counts)) for b in range(a + 1, len(counts) + 1)})
    best = min(error(v) for v in itertools.combinations_with_replacement(means, len(counts)))
    assert error(curve) == pytest.approx(best)


def test_steps_without_examples_follow_the_lower_ones(spark):
    examples = spark.createDataFrame([(0.25, True), (0.25, False), (0.7, True), (1.0, True)], "confidence double, is_right boolean")
    table = {r.step: r.value for r in c.fit_calibration(examples).collect()}
    assert len(table) == 1001 and (table[0], table[250], table[699], table[700], table[1000]) == (0.5, 0.5, 0.5, 1.0, 1.0)
    assert {r.value for r in c.fit_calibration(examples.limit(0)).collect()} == {None}


def test_app_labels(spark, data_dir, tmp_path):
    rows = c.calibrated_app_labels(spark, f"{data_dir}/sf0.01", f"{tmp_path}/calibration").collect()
    rows.sort(key=lambda r: r.raw_confidence)
    values = [r.calibrated_confidence for r in rows]
    assert len(rows) > 1000 and values == sorted(values) and values[0] < values[-1]
    assert spark.read.parquet(f"{tmp_path}/calibration").count() == 1001
