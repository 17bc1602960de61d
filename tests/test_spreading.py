import numpy as np
import pytest

from leafline.operators.spreading import app_set, spread_age_labels, spread_labels

SCHEMA = "id long, app_list string, label string"


def plain_spread(rows, labels):
    """The same shares from one dense linear system over users and apps."""
    sets = [sorted({a for a in (text or "").split("|") if a}) for _, text, _ in rows]
    apps = sorted({a for s in sets for a in s})
    n, place = len(rows), {a: len(rows) + k for k, a in enumerate(apps)}
    system, known = np.eye(n + len(apps)), np.zeros((n + len(apps), len(labels)))
    for i, (_, _, label) in enumerate(rows):
        if label is not None:
            known[i, labels.index(label)] = 1
        elif sets[i]:
            system[i, [place[a] for a in sets[i]]] = -1 / len(sets[i])
    for a in apps:
        users = [i for i in range(n) if a in sets[i]]
        system[place[a], users] = -1 / len(users)
    shares = np.linalg.lstsq(system, known, rcond=None)[0][:n]
    total = known[:n].sum(0)
    found = []
    for i, (key, _, label) in enumerate(rows):
        if label is None and shares[i].sum() > 0.5:
            lift = [shares[i][c] / (total[c] / total.sum()) if total[c] else -1 for c in range(len(labels))]
            best = max(range(len(labels)), key=lambda c: (round(lift[c], 6), -c))
            found.append((key, labels[best], lift[best] / sum(x for x in lift if x >= 0)))
    return sorted(found)


def check(spark, rows, labels):
    frame = spark.createDataFrame(rows, SCHEMA).select("id", app_set("app_list").alias("apps"), "label")
    got = sorted(map(tuple, spread_labels(frame, labels).collect()))
    want = plain_spread(rows, labels)
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want], abs=1e-8)
    return got


def test_shares_solve_the_whole_graph(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(90):
        apps = "|".join(f"a{a}" for a in rng.choice(25, rng.integers(0, 5)))
        rows.append((k, apps, str(rng.integers(0, 3)) if rng.random() < 0.3 else None))
    # Repeated users, odd lists, two users that no label reaches, and a long chain of rare apps.
    rows += rows[:7] + [(100, None, None), (101, "||", None), (102, "lone", None), (103, "lone|other", None), (104, "a1||a1|", None), (200, "c0", "1")]
    rows += [(201 + k, f"c{k}|c{k + 1}", None) for k in range(30)]
    found = {r[0] for r in check(spark, rows, ["0", "1", "2", "3"])}
    assert not found & {100, 101, 102, 103} and {104, 230} <= found


def test_nothing_to_spread(spark):
    assert check(spark, [(1, "a", None), (2, "a|b", None)], ["0", "1"]) == []
    assert check(spark, [(1, "a", "0")], ["0", "1"]) == []


def test_age_labels_of_uncovered_users(spark, data_dir):
    rows = spread_age_labels(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r.featureValue in set("012345678") and 0 < r.confidenceScore <= 1 for r in rows)
