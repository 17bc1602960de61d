import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from leafline.llm import spelling as s


def one_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_variants(texts):
    lower = str.maketrans(s.UPPER, s.LOWER)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    stems = ["banana", "aaaaaa", "straße" + "n", "élevage", "Banane", "abcdefgh", "ÀÉîôûß", "x" * 300, "l×mmmmm"]
    words = []
    for stem in stems:
        for _ in range(14):
            k, letter = rng.randrange(len(stem)), rng.choice("abcxéß")
            changed = rng.choice([stem[:k] + stem[k + 1:], stem[:k] + letter + stem[k:], stem[:k] + letter + stem[k + 1:], stem])
            words += [changed] * rng.choice([1, 4, 5, 6, 30, 200, 1100])
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", "\n"]).join(words[k:k + 50]) for k in range(0, len(words), 50)] + [None, "", " ", "東京"]
    found = s.spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4))
    rows = [tuple(r) for r in found.collect()]
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert len(rows) == len(set(rows)) and set(rows) == plain_variants(texts)


def test_neighbourhoods_hold_every_single_change():
    word = np.array([[1, 3, 3, 2]], np.uint64)
    keys = set(s.neighbourhood(word, 3)[0].tolist())
    changed = [[*word[0, :k], x, *word[0, k + 1:]] for k in range(4) for x in (1, 2, 3)] + [[*word[0, :k], *word[0, k + 1:]] for k in range(4)]
    assert keys == {int(s.neighbourhood(np.array([w], np.uint64), 3)[0, 0]) for w in changed}


def test_no_texts(spark):
    assert s.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert s.count_words(spark.range(3).select(F.lit(None).cast("string").alias("text"))).count() == 0
