"""Group spelling variants: words one edit apart, each under its far more common form.

Comparing all words is out of reach, so letters are hashed to a few symbols
first. Words that differ in one letter have reduced words that are equal or differ
in one symbol. The full one-edit neighbourhood of a reduced word is small: one word
for each symbol left out, and a few for each symbol replaced (an added symbol is
one left out seen from the longer word, so each pair meets once). These neighbours
are joined with the reduced words of the vocabulary, and the original words of
each meeting are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.llm.frames import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Symbols that letters are hashed to.
SYMBOLS = 8
#: Shortest words and fewest occurrences that count.
MIN_LETTERS, MIN_COUNT = 6, 5
#: A form occurs at least so many times as often as its variant.
FORM_RATIO = 5
#: Neighbours that a task holds at a time.
BLOCK_NEIGHBOURS = 1 << 20


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF), with A-Z in lower case; null has none."""
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), "[^a-zÀ-ÿ]+"), "")


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every word of ``text`` with enough letters and occurrences."""
    words = texts.select(F.explode(letter_runs(F.col("text"))).alias("word")).where(F.length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def reduce_letters(words: np.ndarray, symbols: int = SYMBOLS) -> np.ndarray:
    """The symbol (from 1) of each code point."""
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def neighbourhood(reduced: np.ndarray, symbols: int = SYMBOLS) -> np.ndarray:
    """Keys of reduced words of one length (rows): first the words' own, then each word with one symbol replaced or left out.

    A key is a polynomial over the symbols, modulo 2^64, so each change costs one step whatever the length.
    """
    n, width = reduced.shape
    base = np.uint64(0xD1342543DE82EF95)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(width, base)]), dtype=np.uint64)
    terms = reduced * powers[:width]
    own = terms.sum(1, dtype=np.uint64)[:, None]
    replaced = [own - terms + (reduced + np.uint64(k) - np.uint64(1)) % np.uint64(symbols) * powers[:width] + powers[:width] for k in range(1, symbols)]
    # Symbols after the one left out move down by one place.
    moved = np.cumsum((reduced[:, ::-1] * np.concatenate([[np.uint64(0)], powers[:width - 1]])[::-1]), 1, dtype=np.uint64)[:, ::-1]
    left_out = np.cumsum(terms, 1, dtype=np.uint64) - terms + np.concatenate([moved[:, 1:], np.zeros((n, 1), np.uint64)], 1)
    return np.concatenate([own, *replaced, left_out], 1)


def _reduced_keys(around: bool):
    """A mapper from ``word``: ``key, word`` for a reduced word and all its neighbours, or ``key, near`` for itself alone."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["word"].to_numpy(object)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                step = max(1, BLOCK_NEIGHBOURS // int(length * SYMBOLS))
                for part in (words[rows[k:k + step]] for k in range(0, len(rows), step)):
                    points = np.frombuffer("".join(part).encode("utf-32-le"), "<u4").reshape(len(part), length)
                    found = np.sort(neighbourhood(reduce_letters(points))[:, :None if around else 1], 1)
                    fresh = np.concatenate([np.ones((len(part), 1), bool), found[:, 1:] != found[:, :-1]], 1)
                    yield pd.DataFrame({"key": found[fresh].view(np.int64), "word" if around else "near": np.repeat(part, fresh.sum(1))})

    return keys


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for every two distinct words of ``word`` that are one inserted, deleted or replaced letter apart, both ways."""
    keys = words.select("word").mapInPandas(_reduced_keys(True), "key long, word string")
    stored = words.select("word").mapInPandas(_reduced_keys(False), "key long, near string")
    met = keys.join(stored, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
    return met.unionByName(met.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every word of ``word, form``: where following forms ends. Forms must not run in circles."""
    ahead = staged(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = staged(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ahead = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            return ahead


def spelling_variants(texts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every common word in the ``text`` column of ``texts``.

    ``form`` is the most frequent word one edit away (ties: the first in code-point
    order) if it occurs FORM_RATIO times as often or more, else null. ``root`` is
    where following the forms ends, the word itself if it has none. Null and empty
    texts hold no words; every occurrence counts, also in repeated rows.
    """
    words = staged(count_words(texts), "words")
    near = staged(near_words(words), "near-words")
    # The greatest count, then the least word: both as one least struct.
    best = near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    rows = words.join(best, "word", "left")
    ahead = -F.col("best.minus_n") >= FORM_RATIO * F.col("n")
    rows = staged(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                              F.when(ahead, F.col("best.near")).alias("form"), F.when(ahead, -F.col("best.minus_n")).alias("form_n")), "word-forms")
    roots = last_forms(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
