import numpy as np
import pytest

from leafline.operators import anonymity as a


def plain_groups(users, widths, k):
    """Made anew from the rule, on sorted lists."""
    options = []
    for i in range(4):
        column = sorted(u[i] for u in users)
        cut = column[-(-len(users) // 2) - 1]
        low, high = [u for u in users if u[i] <= cut], [u for u in users if u[i] > cut]
        if len(low) >= k and len(high) >= k:
            options.append(((column[-1] - column[0]) / widths[i], -i, low, high))
    if not options:
        return [tuple(x for i in range(4) for x in (min(u[i] for u in users), max(u[i] for u in users))) + (len(users),)]
    *_, low, high = max(options, key=lambda o: o[:2])
    return plain_groups(low, widths, k) + plain_groups(high, widths, k)


@pytest.mark.parametrize("in_one_task", [10**6, 60])
def test_groups_follow_the_rule_in_one_task_or_many(spark, in_one_task):
    rng = np.random.default_rng(2)
    users = [(int(rng.integers(-1, 9)), int(rng.integers(-1, 5)), int(rng.choice([-1, -1, 0, 3])), float(rng.choice([-1.0, 0.5, round(rng.random(), 6)]))) for _ in range(700)]
    users += [(3, 2, 0, 0.25)] * 100
    widths = [max(u[i] for u in users) - min(u[i] for u in users) for i in range(4)]
    frame = spark.createDataFrame(users, "age int, income int, marital int, risk double").repartition(4)
    found = sorted(map(tuple, a.similar_groups(frame, 20, in_one_task).collect()))
    assert found == sorted(plain_groups(users, widths, 20))
    assert min(g[-1] for g in found) >= 20 and sum(g[-1] for g in found) == 800


def test_too_few_users_are_not_published(spark):
    frame = spark.createDataFrame([(1, 1, 1, 0.5)] * 19, "age int, income int, marital int, risk double")
    assert a.similar_groups(frame).count() == 0
    assert [r.users for r in a.similar_groups(frame.union(frame)).collect()] == [38]


def test_export_holds_all_users_and_no_ids(spark, data_dir, tmp_path):
    groups = a.anonymous_profiles(spark, f"{data_dir}/sf0.01", f"{tmp_path}/export")
    assert not any("id" in c for c in groups.columns)
    assert sum(r.users for r in groups.collect()) == a.user_profiles(spark, f"{data_dir}/sf0.01").count()
