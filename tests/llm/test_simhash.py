import random

import pytest
import xxhash

from leafline.llm import simhash as s
from leafline.llm.components import connected_components


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Least index reachable over links of three bits or fewer, by comparing all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("crowded_key", [s.CROWDED_KEY, 3])
def test_near_fingerprints_meet(spark, crowded_key):
    rng = random.Random(crowded_key)
    prints = [rng.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1]
    for _ in range(250):
        near = rng.choice(prints)
        for _ in range(rng.randint(1, 4)):
            near ^= 1 << rng.randrange(64)
        prints.append(near)
    prints = list(dict.fromkeys(prints))
    signed = [x - 2**64 if x >> 63 else x for x in prints]
    frame = spark.createDataFrame([(x,) for x in signed], "fp long")
    got = {r.node: r.root for r in connected_components(s.near_pairs(frame, crowded_key)).collect()}
    want = groups(prints)
    ids = [got.get(x, x) for x in signed]
    assert len(set(zip(ids, want))) == len(set(ids)) == len(set(want))


def test_documents_get_the_least_id_of_their_group(spark, docs, texts):
    by_id = {(k * 37) % len(texts): t for k, t in enumerate(texts)}
    prints = [plain_fingerprint(by_id[i]) for i in range(len(texts))]
    want = groups(prints)
    rows = s.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.fp % 2**64, r.component_id) == (prints[r.doc_id], want[r.doc_id])


def test_one_document_of_each_group_stays(spark, docs, no_docs, texts):
    kept = s.keep_one_per_group(docs)
    ids = sorted(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns
    assert ids == sorted({r.component_id for r in s.near_duplicates(docs).collect()})
    repeated = docs.union(docs.where("doc_id < 9")).union(docs.where("doc_id = 1").selectExpr("null", "text", "source", "n_chars", "words"))
    again = [r.doc_id for r in s.keep_one_per_group(repeated).collect()]
    assert sorted(i for i in again if i is not None) == ids and again.count(None) == 1
    assert s.keep_one_per_group(no_docs).count() == 0


def test_chains_have_one_root(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}
