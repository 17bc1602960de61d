import random
import re

import pytest
from pyspark.sql import functions as F

from leafline.llm import conversations as c

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
# Made-up turns, some of them damaged on purpose.
TEXTS = ["Hello.", "Why?", "cut off", "", " \n", "Done! ", None, "x .", " "]


def plain_repair(rows):
    """Least (cost, audit) and what remains, by trying every edit from each state in turn."""
    seen, faults = set(), []
    for role, text in rows:
        solid = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None)
        seen.add((role, text))

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, audit, out) in list(best.items()):
                to, name = NEXT[state], {"u": "user:", "a": "assistant:"}[NEXT[state]]
                best[to] = min(best.get(to, (10**9,)), (cost + 3, audit + "I", out + [name]))
        return best

    best = with_inserts({"": (0, "", [])})
    for (role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in best.items():
            options = [(state, 4, "D", [])]
            if fault not in ("blank", "duplicate"):
                extra, to = 3 * (fault == "truncated"), NEXT[state]
                options.append((to, 3 + extra, "R", [{"u": "user:", "a": "assistant:"}[to] + text]))
                if role[:1] == to or (role[:1], state) == ("s", ""):
                    options.append((role[:1], extra, "K", [f"{role}:{text}"]))
            for to, price, letter, lines in options:
                after[to] = min(after.get(to, (10**9,)), (cost + price, audit + letter, out + lines))
        best = with_inserts(after)
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(rows, rows[1:])]
    return min(best[s] for s in ("", "a") if s in best), faults, sum(p not in ("su", "ua", "au") for p in pairs)


def made_up(rng, conversations, longest):
    return [(conv, rng.choice([t, t, t, rng.randint(0, 9), None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(TEXTS), "x")
            for conv in conversations for t in range(rng.randint(1, longest))]


@pytest.mark.parametrize("batch", [10000, 7])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, batch):
    rng = random.Random(batch)
    rows = made_up(rng, [None, *range(150)], 12) + made_up(rng, [999], 300)
    rows += rows[:40] * 2
    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        report, turns = c.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, run string").repartition(5))
        found = {r.conv_id: r for r in report.collect()}
        lines = {}
        for r in turns.orderBy("run").collect():
            lines.setdefault(r.conv_id, []).extend(f"{s.role}:{s.text}" for s in r.steps if s.edit != "D")
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", kept)
    by_id = {}
    for conv, turn, role, text, _ in rows:
        by_id.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    assert by_id.keys() == found.keys()
    for conv, own in by_id.items():
        own.sort()
        (cost, audit, out), faults, illegal = plain_repair([x[2:] for x in own])
        known = {x[1] for x in own if x[0]}
        r = found[conv]
        assert (r.cost, r.audit, r.illegal, lines[conv]) == (cost, audit, illegal, out)
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in out))


def test_no_turns(spark):
    report, turns = c.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and turns.where(F.size("steps") > 0).count() == 0
