"""Find passages that several documents share, by content-defined chunks.

A gear rolling hash over the bytes of a text marks boundaries that depend on the
last 16 bytes only, so insertions elsewhere do not move them. From each boundary
a chunk runs to the first boundary at least MIN_BYTES on. Chunks with equal
digests in different documents are repeats, and touching ones that appear first in
the same document join into passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leafline.llm.frames import staged
from leafline.sources.tables import read_table

#: Shortest chunk, about 25 words: a repeated passage of 50 words holds a whole chunk almost surely.
MIN_BYTES = 160
#: Bytes that a boundary depends on.
GEAR_BYTES = 16
#: One position in so many is a boundary, on average (a power of two).
BOUNDARY_SPACING = 16
#: Bytes without a boundary that only a repeating pattern makes likely.
LONG_GAP = 256
#: A fixed random 16-bit number for each byte value.
GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hash(octets: np.ndarray) -> np.ndarray:
    """The rolling hash h = 2h + GEAR[byte] at each byte, by doubling windows."""
    rolled = GEAR[octets]
    width = 1
    while width < GEAR_BYTES:
        rolled[width:] = rolled[width:] + (rolled[:-width] << np.uint16(width))
        width *= 2
    return rolled


def boundaries(rolled: np.ndarray) -> np.ndarray:
    """Positions where the hash before them is low.

    A repeating pattern may hold no low hash at all. In long gaps the least hash
    of the middle part counts as low, so such runs are cut once a period.
    """
    low = rolled < (1 << 16) // BOUNDARY_SPACING
    low[:GEAR_BYTES] = False
    found = np.flatnonzero(low)
    edges = np.concatenate([[0], found, [len(rolled)]])
    for k in np.flatnonzero(np.diff(edges) > LONG_GAP):
        first, last = edges[k] + GEAR_BYTES, edges[k + 1]
        third = (last - first) // 3
        low[first:last] |= rolled[first:last] == rolled[first + third:last - third].min()
    return np.flatnonzero(low) + 1


def cut_chunks(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the chunks of a text; its own start and end are boundaries too."""
    inner = boundaries(gear_hash(np.frombuffer(text, np.uint8)))
    edges = np.concatenate([[0], inner[inner < len(text)], [len(text)]])
    ends = np.searchsorted(edges, edges + MIN_BYTES)
    whole = ends < len(edges)
    return edges[whole], edges[ends[whole]]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id, digest, start, end, first``: ``first`` marks a digest's first chunk in its document."""
    digest_of = xxhash.xxh3_64_intdigest
    for batch in batches:
        texts = pc.cast(pc.fill_null(batch.column("text"), ""), pa.binary())
        for low in range(0, len(texts), 1000):
            rows, digests, starts, ends, firsts = [], [], [], [], []
            for row in range(low, min(low + 1000, len(texts))):
                text = texts[row].as_py()
                if len(text) < MIN_BYTES:
                    continue
                start, end = cut_chunks(text)
                digest = np.array([digest_of(text[a:b]) for a, b in zip(start.tolist(), end.tolist())], np.uint64)
                first = np.zeros(len(digest), bool)
                first[np.unique(digest, return_index=True)[1]] = True
                for kept, part in ((digests, digest), (starts, start), (ends, end), (firsts, first)):
                    kept.append(part)
                rows.append(np.full(len(digest), row))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(digests).view(np.int64)),
                     pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(firsts))],
                    names=["doc_id", "digest", "start", "end", "first"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, start, end, first_doc_id`` of each passage that another row of ``doc_id, text`` holds too.

    ``start`` and ``end`` count bytes of the UTF-8 text. ``first_doc_id`` is the
    least doc_id that holds each chunk of the passage: the row's own id marks the copy to
    keep, and without the passages that name another row one copy of every text is left.
    Passages of one row with different ``first_doc_id`` may overlap. Rows without a doc_id are compared but not reported; null texts hold
    no passages. Text repeated only within one document does not count.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = docs.select("doc_id", "text").mapInArrow(_chunks, f"doc_id {kind}, digest long, start int, end int, first boolean")
    shared = chunks.where("first").groupBy("digest").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc_id")).where("n > 1")
    # Written first, so that the join can split a passage that very many documents share.
    shared = staged(shared.select("digest", "first_doc_id"), "shared-chunks")
    hits = chunks.where(F.col("doc_id").isNotNull()).select("doc_id", "digest", "start", "end").join(shared, "digest")
    order = Window.partitionBy("doc_id", "first_doc_id").orderBy("start", "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = hits.withColumn("opens", F.coalesce(earlier < F.col("start"), F.lit(True)).cast("int"))
    spans = fresh.withColumn("passage", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return spans.groupBy("doc_id", "first_doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).select("doc_id", "start", "end", "first_doc_id")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages that documents share with others."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
