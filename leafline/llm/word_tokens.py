"""Token ids of whole texts by a word-bounded tokenizer, with each distinct word encoded once a batch.

The vocabulary splits at white space, and between letters and other characters,
so the ids of a text are those of its pieces one after the other. A batch is cut
into pieces, the tokenizer library encodes the distinct ones, and their ids are
gathered back into texts, all on Arrow and NumPy arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters encoded at a time, which bounds a worker's memory.
BLOCK_CHARS = 16_000_000
#: Words that go through the tokenizer library as one text.
JOINED_WORDS = 200


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The file ``name`` in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


@cache
def _word_ends(path: str) -> np.ndarray:
    """For each id, whether its token ends a word."""
    vocabulary = _tokenizer(path).get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    return ends


def _library(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in one array, and how many each has."""
    found = [e.ids for e in _tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts


def _word_ids(words: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_library`, for words of letters: many go through it as one text."""
    ids, _ = _library([" ".join(words[k:k + JOINED_WORDS]) for k in range(0, len(words), JOINED_WORDS)], path)
    stops = np.flatnonzero(_word_ends(path)[ids]) + 1
    if len(stops) != len(words):  # a letter that normalization takes apart
        return _library(words, path)
    return ids, np.diff(stops, prepend=0)


def _piece_ids(pieces: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the pieces in one array, and how many each has."""
    # Lower case changes nothing in plain words; special tokens only match as written.
    plain = pc.and_(pc.string_is_ascii(pieces), pc.invert(pc.match_substring(pieces, "<|")))
    distinct = pc.if_else(plain, pc.ascii_lower(pieces), pieces).dictionary_encode()
    letters = pc.utf8_is_alpha(distinct.dictionary)
    word_ids, word_counts = _word_ids(distinct.dictionary.filter(letters).to_pylist(), path)
    other_ids, other_counts = _library(distinct.dictionary.filter(pc.invert(letters)).to_pylist(), path)
    letters = letters.to_numpy(zero_copy_only=False)
    place = np.where(letters, np.cumsum(letters) - 1, len(word_counts) + np.cumsum(~letters) - 1)
    return _gather(np.concatenate([word_ids, other_ids]), np.concatenate([word_counts, other_counts]), place[distinct.indices.to_numpy()])


def _gather(ids: np.ndarray, counts: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` (``counts`` long each) laid out in ``order``."""
    starts = np.cumsum(counts) - counts
    taken = counts[order]
    shift = starts[order] - (np.cumsum(taken) - taken)
    return ids[np.repeat(shift, taken) + np.arange(int(taken.sum()))], taken


def _encode_block(texts: pa.Array, path: str) -> list[np.ndarray]:
    # Marks between a letter and white space are encoded apart from it anyway, so part them and meet fewer distinct pieces.
    # Only after letters that normalization leaves whole: a combining mark that it splits off belongs to the marks that follow.
    apart = pc.replace_substring_regex(texts, r"([A-Za-zÀ-ÖØ-öø-įı-ň])([!#$%&*),.:;?]+)(\s|$)", r"\1 \2\3")
    words = pc.split_pattern(pc.replace_substring(apart, "\n", " "), " ")
    pieces = words.flatten().dictionary_encode()
    ids, taken = _gather(*_piece_ids(pieces.dictionary, path), pieces.indices.to_numpy())
    ends = np.concatenate([[0], np.cumsum(taken)])[words.offsets.to_numpy()]
    return [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]


def encode_texts(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """Unsigned 32-bit ids of each text, without special tokens added; null counts as empty."""
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + BLOCK_CHARS, "right")))
        yield from _encode_block(texts.slice(first, last - first), path)
        first = last
