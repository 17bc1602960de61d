"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint has 64 bits; two fingerprints link at 3 differing bits or fewer.
Three errors leave one of four 16-bit blocks untouched, and put at most one error
into one of the two 23-bit segments taken from the other 48 bits. The binary
Golay code decodes any 23-bit word to the one codeword within three bits. Words
that differ in one bit share a codeword once one of them also looks up its
neighbours: six codewords at most. So each fingerprint is stored under 8 keys of
(block, codeword) and looked up under at most 48, and every linked pair meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from leafline.llm.components import connected_components
from leafline.llm.frames import staged
from leafline.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints under one key beyond which links are found through common neighbours instead of pairs.
CROWDED_KEY = 4000
#: Shingles whose bits are added up at a time.
SHINGLE_BLOCK = 1 << 16
#: Generator of the [23, 12] Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY_GENERATOR = 0b110001110101


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles, A-Z in lower case.

    Shorter texts are one shingle; texts without words, null ones included, give 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate([[0], ends[:-1]])[: max(1, len(parts) - words + 1)].tolist()
    stops = (ends[min(words, len(parts)) - 1:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), SHINGLE_BLOCK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[k:k + SHINGLE_BLOCK], stops[k:k + SHINGLE_BLOCK])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def fingerprint_column(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series(np.array([fingerprint(t) for t in batch], np.uint64).view(np.int64))


@cache
def _syndrome_errors() -> np.ndarray:
    """The error of at most three bits behind each of the 2,048 syndromes."""
    errors = np.zeros(2048, np.int64)
    words = np.array([sum(1 << i for i in c) for n in range(4) for c in combinations(range(23), n)], np.int64)
    errors[_syndrome(words)] = words
    return errors


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12 message bits of the codeword nearest to each 23-bit word."""
    return (words ^ _syndrome_errors()[_syndrome(words)]) >> 11


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Own keys (n, 8) and lookup keys (n, 8, 24) of fingerprints; lookups repeat."""
    prints = prints.view(np.uint64)
    own, near = [], []
    flips = np.concatenate([[0], 1 << np.arange(23)])
    for block in range(4):
        exact = ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
        low = prints & np.uint64((1 << 16 * block) - 1)
        high = (prints >> np.uint64(16 * block + 15) >> np.uint64(1)) << np.uint64(16 * block)
        rest = (low | high).astype(np.int64)
        for half in range(2):
            segment = (rest >> (24 * half)) & 0x7FFFFF
            base = ((block * 2 + half) << 28) | (exact << 12)
            own.append(base | codeword_index(segment))
            near.append(base[:, None] | codeword_index((segment[:, None] ^ flips).ravel()).reshape(-1, 24))
    return np.stack(own, 1), np.stack(near, 1)


def _key_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``bucket, fp, stored``: a stored row per own key and a lookup row per other near key."""
    for batch in batches:
        for k in range(0, len(batch), 2000):
            prints = batch["fp"].to_numpy(np.int64)[k:k + 2000]
            own, near = _keys(prints)
            near = np.sort(near, axis=2)
            fresh = np.concatenate([np.ones_like(near[:, :, :1], bool), near[:, :, 1:] != near[:, :, :-1]], 2) & (near != own[:, :, None])
            rows, _, _ = np.nonzero(fresh)
            yield pd.DataFrame({
                "bucket": np.concatenate([own.ravel(), near[fresh]]),
                "fp": np.concatenate([np.repeat(prints, own.shape[1]), prints[rows]]),
                "stored": np.concatenate([np.ones(own.size, bool), np.zeros(len(rows), bool)]),
            })


def _ball(radius: int):
    """A mapper to ``point, fp``: every point within ``radius`` bits of a fingerprint."""
    masks = np.array([sum(1 << i for i in c) for n in range(radius + 1) for c in combinations(range(64), n)], np.uint64)

    def points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                prints = batch["fp"].to_numpy(np.int64)[k:k + 500]
                near = (prints.view(np.uint64)[:, None] ^ masks).ravel().view(np.int64)
                yield pd.DataFrame({"point": near, "fp": np.repeat(prints, len(masks))})

    return points


def _crowded_links(members: DataFrame) -> DataFrame:
    """Links among fingerprints of crowded keys, in work proportional to their number.

    Fingerprints at three bits or fewer have a point within one bit of one and
    two bits of the other. Everything within two bits of a point links to the
    least fingerprint within one bit of it, which is at most three bits away.
    """
    schema = "point long, fp long"
    centres = members.mapInPandas(_ball(1), schema).groupBy("point").agg(F.min("fp").alias("b"))
    links = members.mapInPandas(_ball(2), schema).join(centres, "point").select(F.col("fp").alias("a"), "b")
    return links.where("a != b").distinct()


def near_pairs(prints: DataFrame, crowded_key: int = CROWDED_KEY) -> DataFrame:
    """Pairs ``a, b`` that connect the distinct fingerprints ``fp`` wherever 3 bits or fewer differ.

    Below ``crowded_key`` fingerprints a key, these are all linked pairs; in
    crowded keys they are enough of them to give the same components.
    """
    keys = staged(prints.mapInPandas(_key_rows, "bucket long, fp long, stored boolean"), "simhash-keys")
    sizes = keys.groupBy("bucket").agg(F.count("*").alias("n"))
    crowded = staged(sizes.where(F.col("n") > crowded_key).select("bucket"), "crowded-keys")
    calm = keys
    links = None
    if not crowded.isEmpty():
        calm = keys.join(crowded, "bucket", "left_anti")
        links = _crowded_links(keys.join(crowded, "bucket", "left_semi").select("fp").distinct())
    stored = calm.where("stored").select("bucket", F.col("fp").alias("b"))
    pairs = calm.select("bucket", F.col("fp").alias("a")).join(stored, "bucket").where(
        (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs if links is None else pairs.unionByName(links)


def near_duplicates(docs: DataFrame, crowded_key: int = CROWDED_KEY) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the least doc_id reachable over links, the row's own
    included; null ids are passed over unless a component has no other. Equal
    fingerprints, those of texts without words too, always link.
    """
    marked = staged(docs.select("doc_id", fingerprint_column("text").alias("fp")), "fingerprints")
    prints = staged(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_pairs(prints.select("fp"), crowded_key))
    placed = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = staged(placed.join(groups, "root").select("fp", "component_id"), "classes")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the least of its near-duplicate group.

    A doc_id names one document, so rows that repeat a kept one are reduced to
    one of them. Rows without a doc_id cannot be told apart by it and all stay.
    """
    marks = near_duplicates(docs.select("doc_id", "text")).where(F.col("doc_id").isNotNull())
    chosen = F.count_if(F.col("doc_id") == F.col("component_id"))
    other = staged(marks.groupBy("doc_id").agg(chosen.alias("kept")).where("kept != 1"), "other-copies")
    single = docs.join(other, "doc_id", "left_anti")
    repeated = other.where("kept > 1")
    if not repeated.isEmpty():
        single = single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return single.select(*docs.columns)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
