from collections import Counter

import pytest

from leafline.llm import sharding as s


def test_shares_are_even_and_stable():
    names = [f"s{k}" for k in range(10)]
    table = s.fill_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = s.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 250
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            s.fill_table(bad, 1009)
    with pytest.raises(ValueError):
        s.fill_table(["a"], 1000)


def test_every_row_gets_the_shard_of_its_key(spark, docs, no_docs):
    extra = docs.withColumnRenamed("words", "shard").union(docs.where("doc_id < 3"))
    rows = s.assign_shards(extra, "doc_id", ["a", "b", "c"], 101).collect()
    assert len(rows) == docs.count() + 3
    assert len({(r.doc_id, r.shard) for r in rows}) == docs.count() and {r.shard for r in rows} == {"a", "b", "c"}
    nulls = s.assign_shards(docs.selectExpr("cast(null as string) as k"), "k").collect()
    assert len({r.shard for r in nulls}) == 1 and len(nulls) == docs.count()
    assert s.assign_shards(no_docs, "doc_id").count() == 0
