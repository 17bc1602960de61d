import random
import re

import numpy as np
import pytest

from leafline.llm import set_joins as s


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets, root = {i: plain_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if j < i and both and 100 * both >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                least, other = sorted((root[i], root[j]))
                root = {k: least if r == other else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def near_copies(rng, base, n, changes):
    found = []
    for _ in range(n):
        words = list(base)
        for _ in range(rng.randint(0, changes)):
            words[rng.randrange(len(words))] = rng.choice("abcdefgh")
        found.append(" ".join(words))
    return found


@pytest.mark.parametrize("leaf, block", [(512, 400_000), (4, 300)])
def test_groups_match_a_comparison_of_all_pairs(spark, texts, monkeypatch, leaf, block):
    monkeypatch.setattr(s, "LEAF_POINTS", leaf)
    monkeypatch.setattr(s, "BLOCK_SHINGLES", block)
    rng = random.Random(leaf)
    words = [f"w{k}" for k in range(500)]
    every = list(texts) + ["A b c d", "a B c d", "a b c", "a b c d e", "one", "one two"]
    passage = " ".join(rng.choices(words, k=60))
    for size, changes in ((6, 1), (12, 1), (30, 3), (120, 9), (400, 20), (1500, 60), (9000, 300)):
        every += near_copies(rng, rng.choices(words, k=size), 25, changes)
        every += [" ".join(rng.choices(words, k=size)) + " " + passage for _ in range(4)]
    rng.shuffle(every)
    by_id = dict(enumerate(every))
    rows = [(i, t, 1, "x") for i, t in by_id.items()] + [(None, every[0], 1, "x")]
    found = s.similar_documents(spark.createDataFrame(rows, "doc_id long, text string, n_shingles long, family string").repartition(3)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == plain_groups(by_id)
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_similar_sets_share_a_slice():
    rng = np.random.default_rng(1)
    for size in [*range(1, 60), 100, 333, 1000]:
        for _ in range(20):
            one = rng.integers(0, 2**64, size, dtype=np.uint64)
            added = int(rng.integers(0, size // 4 + 1))
            swapped = min(added, int((size - 4 * added) // 9 if size >= 4 * added else 0))
            other = np.concatenate([one[swapped:], rng.integers(0, 2**64, added, dtype=np.uint64)])
            both = len(np.intersect1d(one, other))
            if 100 * both >= 80 * (size + len(other) - both):
                assert np.intersect1d(s.slice_keys(np.unique(one)), s.slice_keys(np.unique(other))).size


@pytest.mark.parametrize("size", [300, 438, 1000, 2000])
def test_keys_are_few_and_apart_by_size(size):
    every = np.unique(np.random.default_rng(size).integers(0, 2**64, 4 * size, dtype=np.uint64))
    part = np.sort(np.random.default_rng(1).permutation(every)[:size])
    assert len(s.slice_keys(part)) <= 2 * (size // 4 + 1)
    assert not np.intersect1d(s.slice_keys(part), s.slice_keys(every)).size


def test_long_texts_with_a_common_passage_are_not_taken_for_near_copies(spark, monkeypatch):
    rng, sizes, links = random.Random(3), [], s._links
    passage = [f"p{k}" for k in range(250)]
    long = [" ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(12_000)]) for _ in range(20)]
    monkeypatch.setattr(s, "_links", lambda docs, families: sizes.append(families.count()) or links(docs, families))
    found = s.similar_documents(spark.createDataFrame(list(enumerate([*long, " ".join(passage)])), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found) and len(found) == 21
    assert sizes == [0]


def test_no_documents(spark, no_docs):
    assert s.similar_documents(no_docs).count() == 0
