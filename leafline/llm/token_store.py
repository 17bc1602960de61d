"""A compact table of token ids: bit-plane shuffled, compressed blocks with an index.

Rows are chunks of whole documents in ascending doc_id order. The ids of a chunk
are cut into fixed-size blocks; each block is transposed into planes, which hold
the same bit (or byte) of every id, and each plane is compressed with zstandard. High planes are
almost constant, so they take next to no room. Parquet keeps the index columns
apart from the payload, so looking up documents reads no ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leafline.llm.word_tokens import encode_texts, tokenizer_path
from leafline.sources.tables import read_table
from leafline.workspace import fresh_dir

END_OF_TEXT = 1
BLOCK_IDS = 1 << 15
#: Ids after which a chunk ends, at the end of a document.
CHUNK_IDS = 1 << 20
#: Bits of an id, and the planes they are cut into: 32 planes of one bit or 4 of eight.
PLANES = {"bit": 32, "byte": 4}


def shuffle_block(ids: np.ndarray, unit: str = "byte") -> np.ndarray:
    """``ids`` (unsigned 32-bit) as one row of bytes per plane."""
    octets = np.ascontiguousarray(ids.astype("<u4", copy=False)).view(np.uint8).reshape(-1, 4)
    if unit == "byte":
        return np.ascontiguousarray(octets.T)
    return np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1, bitorder="little")


def unshuffle_block(planes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`shuffle_block` laid out."""
    if len(planes) == PLANES["byte"]:
        octets = np.ascontiguousarray(planes.T)
    else:
        octets = np.packbits(np.unpackbits(planes, axis=1, bitorder="little")[:, :count].T, axis=1, bitorder="little")
    return np.ascontiguousarray(octets).view("<u4").ravel()


def encode_chunk(ids: np.ndarray, unit: str = "byte") -> tuple[bytes, list[int]]:
    """The compressed planes of all blocks one after the other, and where each ends."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    parts = [squeeze(plane.tobytes()) for k in range(0, len(ids), BLOCK_IDS) for plane in shuffle_block(ids[k:k + BLOCK_IDS], unit)]
    return b"".join(parts), np.cumsum([len(p) for p in parts]).tolist()


def decode_chunk(payload: bytes, ends: list[int], count: int, unit: str = "byte") -> np.ndarray:
    """The ``count`` ids of a chunk."""
    expand, planes, out = zstandard.ZstdDecompressor().decompress, PLANES[unit], []
    bounds = [0, *ends]
    for block in range(0, len(ends), planes):
        rows = [np.frombuffer(expand(payload[a:b]), np.uint8) for a, b in zip(bounds[block:block + planes], bounds[block + 1:])]
        out.append(unshuffle_block(np.stack(rows), min(BLOCK_IDS, count - block // planes * BLOCK_IDS)))
    return np.concatenate(out) if out else np.zeros(0, np.uint32)


def write_token_store(docs: DataFrame, path: str, tokenizer: str | None = None, unit: str = "byte") -> None:
    """Tokenize every row of ``doc_id, text`` and write the ids to the new folder ``path``.

    Each document ends with the id 1; null texts are empty. Rows are ordered by
    doc_id, null ids first; rows that repeat a doc_id are each written. Columns: shard, chunk (in order within
    and across shards), doc_ids, lengths (ids of each document), plane_ends, payload.
    """
    vocabulary = tokenizer_path() if tokenizer is None else tokenizer
    kind = docs.schema["doc_id"].dataType.simpleString()

    def chunk_row(chunk: int, doc_ids: list[pa.Scalar], tokens: list[np.ndarray], kind: pa.DataType) -> pa.RecordBatch:
        payload, ends = encode_chunk(np.concatenate(tokens), unit)
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk], pa.int32()), pa.array([doc_ids], pa.list_(kind)), pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())),
             pa.array([ends], pa.list_(pa.int64())), pa.array([payload], pa.binary())],
            names=["chunk", "doc_ids", "lengths", "plane_ends", "payload"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, doc_ids, tokens, column = 0, 0, [], [], None
        for batch in batches:
            column = batch.column("doc_id")
            for doc_id, ids in zip(column.to_pylist(), encode_texts(batch.column("text"), vocabulary)):
                doc_ids.append(doc_id)
                tokens.append(np.append(ids, np.uint32(END_OF_TEXT)))
                size += len(tokens[-1])
                if size >= CHUNK_IDS:
                    yield chunk_row(chunk, doc_ids, tokens, column.type)
                    chunk, size, doc_ids, tokens = chunk + 1, 0, [], []
        if tokens:
            yield chunk_row(chunk, doc_ids, tokens, column.type)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = ordered.mapInArrow(encode, f"chunk int, doc_ids array<{kind}>, lengths array<long>, plane_ends array<long>, payload binary")
    chunks.select(F.spark_partition_id().alias("shard"), "*").write.option("compression", "none").parquet(path)


def read_token_store(spark: SparkSession, path: str, unit: str = "byte") -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of every stored document.

    ``start`` counts the ids of all documents before it.
    """
    chunks = spark.read.parquet(path)
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = chunks.select("shard", total.alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
    # One row per shard, so a single task orders them with ease; chunks are then placed within their shard.
    earlier = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum(total).over(Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    places = chunks.select("shard", "chunk", F.coalesce(inside, F.lit(0)).alias("inside")).join(
        shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("before")), "shard").select(
        "shard", "chunk", (F.col("before") + F.col("inside")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                lengths = np.array(row["lengths"].as_py(), np.int64)
                ids = decode_chunk(row["payload"].as_py(), row["plane_ends"].as_py(), int(lengths.sum()), unit)
                stops = np.cumsum(lengths)
                starts = stops - lengths
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(starts + row["first"].as_py()), pa.array(lengths),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, stops)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "token_ids"])

    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = chunks.join(places, ["shard", "chunk"]).select("doc_ids", "lengths", "plane_ends", "payload", "first")
    return rows.mapInArrow(decode, f"doc_id {kind}, start long, n_tokens long, token_ids binary")


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token store of all documents, read it back and give each document's place and checksum."""
    path = fresh_dir(spark, "token-store")
    write_token_store(read_table(spark, base_dir, "documents"), path)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
