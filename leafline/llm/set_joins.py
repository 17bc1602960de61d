"""Documents that share most of their word shingles, found through vectors of group counts.

A document is the set of its distinct five-word shingles. Shingles are hashed to
GROUPS groups or, for large sets, to one group for every one or two shingles, and the counts of a set's shingles by group are a point: two sets
share at most the sum of the lesser count in each group. Leaves of up to
LEAF_POINTS points carry the greatest count of each group; two leaves whose
summed minima are too small are passed over as a whole, then points are compared
in the same way, and the pairs that remain are settled on the shingles themselves.

Points are dealt to trees by slices. Sets that link differ in few shingles: fewer
than the slices of hash values that a set falls into. So they hold the same
shingles in at least one slice, and a tree for each slice and content misses no link.
Trees hold sets of similar size only: the counts of much longer sets, added up to the
few groups of a short one, would all look alike.
Leaves report only links that join parts which were apart, so groups of many near
copies never become lists of all their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leafline.llm.components import connected_components
from leafline.llm.frames import staged
from leafline.sources.tables import read_table

SHINGLE_WORDS = 5
#: Sets link from this similarity on, in percent.
MIN_PERCENT = 80
#: Groups that shingles are hashed to, at least (a power of two).
GROUPS = 256
LEAF_POINTS = 512
#: Shingles in a block of sets that are compared in one task.
BLOCK_SHINGLES = 400_000
#: Bytes of text worked on at a time.
BLOCK_BYTES = 8_000_000
#: Least set sizes of each size class; members of linked pairs are in one class or in neighbouring ones.
CLASSES = np.array(sorted({int(1.5 ** k) for k in range(100)}))
#: Shingles in a slice on average, at most.
SLICE_SHINGLES = 3.2


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles, A-Z in lower case; without words, none."""
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    sizes = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))])
    powers = np.cumprod(np.full(SHINGLE_WORDS, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(sizes, sizes[low] + BLOCK_BYTES, "right")) - 1)
        words = pc.ascii_split_whitespace(texts.slice(low, high - low))
        flat = words.flatten().dictionary_encode()
        known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
        filled = pc.not_equal(flat.dictionary, "").to_numpy(zero_copy_only=False)
        places = flat.indices.to_numpy()
        kept = filled[places] if len(places) else np.zeros(0, bool)
        hashes = known[places[kept]] if len(places) else np.zeros(0, np.uint64)
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        ends = np.concatenate([[0], np.cumsum(kept)])[offsets]
        rolled = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled += hashes[k:k + len(rolled)] * powers[k]
        for a, b in zip(ends[:-1], ends[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(rolled[a:b - SHINGLE_WORDS + 1])
            else:  # the whole sequence, apart from longer ones
                yield (hashes[a:b] * powers[:b - a]).sum(keepdims=True, dtype=np.uint64) ^ np.uint64(b - a) if b > a else hashes[a:b]
        low = high


def _content(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """Shingles in each group; 255 stands for more, too."""
    groups = max(GROUPS, 1 << (len(shingles) // 2).bit_length())
    return np.minimum(np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups), 255).astype(np.uint8)


def slice_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of which sets of similarity MIN_PERCENT or more share at least one.

    A linked pair differs in at most a quarter as many shingles as either set has,
    so in at most as many slices. The least slice that both hold unchanged is then
    among that many and one of the least slices of each. A set in too few slices for
    that adds its least hashes, of which it shares one with any such partner.
    Keys belong to a size class: sets too unlike in size to link have none in common.
    """
    size, keys = len(shingles), []
    changed = size // 4
    own = int(np.searchsorted(CLASSES, size, "right")) - 1
    for k in (own, own - 1):
        largest = int(CLASSES[k + 1]) - 1
        if k == own or k >= 0 and MIN_PERCENT * size <= 100 * largest:
            slices = np.uint64(max(1, round(largest / SLICE_SHINGLES)))
            # Hashes are sorted, so the shingles of a slice are neighbours.
            part = (shingles >> np.uint64(32)) * slices >> np.uint64(32)
            firsts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            mark = np.uint64(xxhash.xxh3_64_intdigest(b"%d" % k))
            keys.append(np.sort(np.add.reduceat(shingles, firsts))[:changed + 1] ^ mark)
            if len(firsts) <= changed:
                keys.append(shingles[:size - -(-MIN_PERCENT * size // 100) + 1] ^ ~mark)
    return np.unique(np.concatenate(keys))


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, content and compressed group counts of every set; counts travel to each leaf of a point."""
    for batch in batches:
        sets = [(len(s), _content(s), zlib.compress(group_counts(s), 1)) for s in shingle_sets(batch.column("text"))]
        sizes, contents, counts = zip(*sets) if sets else ((), (), ())
        points = np.frombuffer(b"".join(c[:8] for c in contents), "<i8")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(points), pa.array(counts, pa.binary())],
                                         names=["doc_id", "n_shingles", "content", "point", "counts"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, point`` of every set; copies within a batch count once."""
    for batch in batches:
        seen, keys, points = set(), [], []
        for shingles in shingle_sets(batch.column("text")):
            point = _content(shingles)[:8]
            if len(shingles) and point not in seen:
                seen.add(point)
                keys.append(slice_keys(shingles))
                points.append(np.full(len(keys[-1]), np.frombuffer(point, "<i8")[0]))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(points))], names=["key", "point"])


def joining_pairs(left: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Enough linked pairs to connect all that are.

    Without any False in ``left`` all members are compared, else those that are left with those that are not.
    ``linked`` tells which of several members link to one.
    """
    parts, found, inner = np.arange(len(left)), [], left.all()
    for k in np.flatnonzero(left):
        others = np.flatnonzero((parts != parts[k]) & (np.arange(len(left)) > k if inner else ~left))
        if len(others):
            hits = others[linked(k, others)]
            for part, first in zip(*np.unique(parts[hits], return_index=True)):
                found.append((k, hits[first]))
                parts[parts == part] = parts[k]
    return found


def _near_counts(sizes: np.ndarray, data: list[bytes], left: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of points whose summed minima allow a link."""
    data = [zlib.decompress(d) for d in data]
    open_ended = np.array([b"\xff" in d for d in data])
    # Vectors of different width meet in the groups of the narrowest one.
    width = min(map(len, data), default=GROUPS)
    counts = np.array([np.frombuffer(d, np.uint8).reshape(-1, width).sum(0, dtype=np.uint16) for d in data])

    def possible(shared: np.ndarray, both: np.ndarray) -> np.ndarray:
        return (100 + MIN_PERCENT) * shared >= MIN_PERCENT * both

    if not left.all() and not open_ended.any():
        boxes = counts[left].max(0), counts[~left].max(0)
        if not possible(np.minimum(*boxes).sum(dtype=np.int64), sizes[left].min() + sizes[~left].min()):
            return []
    return joining_pairs(left, lambda k, others: possible(np.minimum(counts[k], counts[others]).sum(1, dtype=np.int64), sizes[k] + sizes[others])
                         | open_ended[k] | open_ended[others])


def _near_sets(sizes: np.ndarray, data: list[bytes], left: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of sets that link, by their shingles."""
    values, codes = np.unique(np.frombuffer(b"".join(data), "<u8"), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(len(values), np.int64)

    def linked(k: int, others: np.ndarray) -> np.ndarray:
        close = others[MIN_PERCENT * np.maximum(sizes[k], sizes[others]) <= 100 * np.minimum(sizes[k], sizes[others])]
        own = codes[starts[k]:starts[k] + sizes[k]]
        held[own] = 1
        if 4 * len(close) < len(sizes):
            shared = np.array([held[codes[starts[j]:starts[j] + sizes[j]]].sum() for j in close], np.int64)
        else:
            shared = np.add.reduceat(held[codes], starts)[close]
        held[own] = 0
        result = np.zeros(len(sizes), bool)
        result[close] = 100 * shared >= MIN_PERCENT * (sizes[k] + sizes[close] - shared)
        return result[others]

    return joining_pairs(left, linked)


def _leaf_links(compare: Callable[[np.ndarray, list[bytes], np.ndarray], list[tuple[int, int]]]):
    """A mapper from ``leaf, name, size, data, left``, sorted by leaf, to links ``a, b`` of names."""

    def whole_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            leaves = rows.column("leaf").to_numpy()
            last = int(np.searchsorted(leaves, leaves[-1])) if len(leaves) else 0
            if last:
                yield rows.slice(0, last)
            rest = rows.slice(last)
        if rest is not None:
            yield rest

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_leaves(batches):
            leaves, sizes, left = (rows.column(c).to_numpy() for c in ("leaf", "size", "left"))
            names, data, pairs = rows.column("name").combine_chunks(), rows.column("data"), []
            edges = np.concatenate([[0], np.flatnonzero(leaves[1:] != leaves[:-1]) + 1, [len(leaves)]])
            for a, b in zip(edges[:-1], edges[1:]):
                pairs += [(a + i, a + j) for i, j in compare(sizes[a:b], data.slice(a, b - a).to_pylist(), left[a:b])]
            one, other = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([names.take(pa.array(one)), names.take(pa.array(other))], names=["a", "b"])

    return links


def _possible_links(docs: DataFrame, points: DataFrame) -> DataFrame:
    """``a, b``: enough pairs of points that may link to connect all that do."""
    order = Window.partitionBy("key").orderBy("point")
    keys = docs.mapInArrow(_keys, "key long, point long").withColumn("before", F.lag("point").over(order))
    keys = keys.where(F.col("before").isNull() | (F.col("before") != F.col("point"))).select(
        "key", "point", F.row_number().over(order).alias("place"), F.lead("point").over(order).alias("after"))
    shared = keys.where((F.col("place") > 1) | F.col("after").isNotNull()).withColumn("leaf", F.floor((F.col("place") - 1) / LEAF_POINTS))
    leaves = staged(shared.groupBy("key", "leaf").agg(F.sort_array(F.collect_list("point")).alias("points")), "leaves")
    large = leaves.where(F.size("points") == LEAF_POINTS).select("key").distinct()
    crowded = leaves.join(large, "key", "left_semi")
    across = crowded.join(crowded.select("key", F.col("leaf").alias("next"), F.col("points").alias("others")), "key").where("leaf < next")
    # Near copies share many slices, which makes many equal leaves.
    every = leaves.where(F.size("points") > 1).select("points", F.array().cast("array<bigint>").alias("others")).unionByName(across.select("points", "others")).distinct()
    every = staged(every.withColumn("leaf", F.monotonically_increasing_id()), "distinct-leaves")
    rows = every.select("leaf", F.explode("points").alias("point"), F.lit(True).alias("left")).unionByName(
        every.select("leaf", F.explode("others").alias("point"), F.lit(False).alias("left")))
    filled = rows.join(points, "point").select("leaf", F.col("point").alias("name"), F.col("n_shingles").alias("size"), F.col("counts").alias("data"), "left")
    return filled.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(_leaf_links(_near_counts), "a long, b long")


def _links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """``a, b``: enough linked pairs of documents to connect all that link within ``family`` (``doc_id, n_shingles, family``)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    before = F.sum("n_shingles").over(Window.partitionBy("family").orderBy("n_shingles", "doc_id"))
    placed = staged(families.withColumn("block", F.floor(before / BLOCK_SHINGLES)), "families")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.astype("<u8").tobytes() for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "family", "block")] + [pa.array([len(s) // 8 for s in found], pa.int64()), pa.array(found, pa.binary())],
                                             names=["name", "family", "block", "size", "data"])

    rows = docs.join(placed.drop("n_shingles"), "doc_id").select("doc_id", "text", "family", "block")
    rows = staged(rows.mapInArrow(sets, f"name {kind}, family long, block long, size long, data binary").where("size > 0"), "sets")
    blocks = rows.groupBy("family", "block").agg(F.count("*").alias("n"), F.min("size").alias("least"), F.max("size").alias("most"))
    right = blocks.select("family", F.col("block").alias("next"), F.col("least").alias("next_least"))
    across = blocks.join(right, "family").where((F.col("block") < F.col("next")) & (MIN_PERCENT * F.col("next_least") <= 100 * F.col("most")))
    every = blocks.where("n > 1").select("family", "block", F.lit(None).cast("long").alias("next")).unionByName(across.select("family", "block", "next"))
    every = staged(every.withColumn("leaf", F.monotonically_increasing_id()), "block-pairs")
    sides = every.select("leaf", "family", "block", F.lit(True).alias("left")).unionByName(
        every.where("next IS NOT NULL").select("leaf", "family", F.col("next").alias("block"), F.lit(False).alias("left")))
    members = rows.join(sides, ["family", "block"]).select("leaf", "name", "size", "data", "left")
    return members.repartition("leaf").sortWithinPartitions("leaf").mapInArrow(_leaf_links(_near_sets), f"a {kind}, b {kind}")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``; other columns are ignored.

    ``component_id`` is the least doc_id reachable over links, the row's own included. Texts without
    words, null ones too, have empty sets and link with nothing. Rows without a doc_id take
    no part in links and have no component.
    """
    docs = docs.select("doc_id", "text")
    named = docs.where(F.col("doc_id").isNotNull())
    marks = staged(docs.mapInArrow(_points, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, content binary, point long, counts binary"), "points")
    full = marks.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    # Equal sets form one class, named by its least doc_id.
    classes = staged(full.groupBy("content").agg(F.min("doc_id").alias("first"), F.first("point").alias("point"), F.first("n_shingles").alias("n_shingles")), "classes")
    points = full.groupBy("point").agg(F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts"))
    roots = connected_components(_possible_links(named, points)).select(F.col("node").alias("point"), F.col("root").alias("family"))
    families = classes.join(roots, "point").select(F.col("first").alias("doc_id"), "n_shingles", "family")
    linked = connected_components(_links(named, families))
    placed = staged(classes.join(linked, F.col("first") == F.col("node"), "left").select("content", F.coalesce("root", "first").alias("component")), "components")
    return marks.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("content")).alias("content")).join(
        placed, "content", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set size and similarity group of every document."""
    return similar_documents(read_table(spark, base_dir, "documents"))
