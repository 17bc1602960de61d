"""Token counts of texts under a SentencePiece BPE vocabulary, without making ids.

Counting needs only how many merges happen: a text has as many tokens as symbols
at first, less one for each merge. The pairs wait in a heap by rank while a linked
list joins the symbols. Neighbours that no piece of the vocabulary holds side by
side can never merge, so texts are cut there, and equal parts are counted once.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from leafline.llm.word_tokens import tokenizer_path
from leafline.sources.tables import read_table

VOCABULARY_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"
#: Counts a worker remembers before it starts afresh.
REMEMBERED_PARTS = 500_000
#: A part of a text: spaces and what follows them up to the next space.
_PART = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class MergeCounter:
    """Counts tokens under a SentencePiece BPE model with byte fallback and no normalization rules."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ranks = {model.id_to_piece(i): -model.get_score(i) for i in usable}
        self.pairs = {piece[i:i + 2] for piece in self.ranks for i in range(len(piece) - 1)}
        self.parts: dict[str, int] = {}
        self.runs: dict[str, int] = {}

    def _merge(self, run: str) -> int:
        """Tokens of a text whose neighbours may all merge: its symbols less its merges."""
        ranks = self.ranks
        count = sum(1 if c in ranks else len(c.encode()) for c in run)
        symbols: list[str | None] = list(run)
        after = list(range(1, len(run) + 1))
        before = list(range(-1, len(run) - 1))
        heap = [(ranks[p], i, p) for i in range(len(run) - 1) if (p := run[i:i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, piece = heapq.heappop(heap)
            right = after[left]
            if symbols[left] is None or right >= len(run) or symbols[left] + symbols[right] != piece:
                continue  # a symbol of this pair has merged with another since
            symbols[left], symbols[right] = piece, None
            count -= 1
            after[left] = follower = after[right]
            if follower < len(run):
                before[follower] = left
                if (p := piece + symbols[follower]) in ranks:
                    heapq.heappush(heap, (ranks[p], left, p))
            leader = before[left]
            if leader >= 0 and (p := symbols[leader] + piece) in ranks:
                heapq.heappush(heap, (ranks[p], leader, p))
        return count

    def _count_part(self, part: str) -> int:
        total = first = 0
        for i in range(1, len(part) + 1):
            if i == len(part) or part[i - 1:i + 1] not in self.pairs:
                run = part[first:i]
                found = self.runs.get(run)
                if found is None:
                    found = self.runs[run] = self._merge(run)
                total, first = total + found, i
        return total

    def count(self, text: str | None) -> int:
        """Tokens of ``text`` without begin or end tokens; null and empty texts have none."""
        if not text:
            return 0
        if max(len(self.parts), len(self.runs)) > REMEMBERED_PARTS:
            self.parts.clear()
            self.runs.clear()
        total, parts = 0, self.parts
        for part in _PART.findall(SPACE + text.replace(" ", SPACE)):
            found = parts.get(part)
            if found is None:
                found = parts[part] = self._count_part(part)
            total += found
        return total


@cache
def merge_counter(path: str) -> MergeCounter:
    """This worker process's counter for a vocabulary file."""
    return MergeCounter(path)


def token_count_column(path: str):
    """A column function giving each text's token count."""

    @F.pandas_udf(LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = merge_counter(path)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``doc_id, text``; null texts count as empty."""
    path = vocabulary or tokenizer_path(name=VOCABULARY_FILE)
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count_column(path)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, base_dir, "documents"))
