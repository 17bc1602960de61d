import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leafline.llm import packing as p
from leafline.llm.word_tokens import tokenizer_path


def layout(runs):
    bins = {}
    for r in runs:
        for q in range(r.sequences):
            for e in range(r.each):
                bins.setdefault(r.first + q, []).append((r.offset + e * r.length, r.length))
    return {k: sorted(v) for k, v in bins.items()}


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
def test_plans_hold_every_piece_without_gaps(counts):
    bins, seen = layout(p.plan_sequences(counts, 30)), {}
    for pieces in bins.values():
        end = 0
        for offset, length in pieces:
            assert offset == end
            end += length
            seen[length] = seen.get(length, 0) + 1
        assert end <= 30
    assert seen == counts
    total = sum(k * n for k, n in counts.items())
    assert len(bins) <= max(-(-total // 30) * 1.7 + 1, sum(n for k, n in counts.items() if k > 15))


def test_exact_partners_are_fixed_together():
    assert len(layout(p.plan_sequences({7: 3, 3: 3, 10: 2}, 10))) == 5


@pytest.mark.parametrize("capacity", [7, 2048])
def test_pieces_rebuild_the_documents(spark, docs, texts, capacity):
    rows = p.pack_pieces(p.staged(p.cut_documents(docs, capacity), "pieces"), capacity).collect()
    library = Tokenizer.from_file(tokenizer_path())
    by_doc, by_sequence = {}, {}
    for r in rows:
        ids = np.frombuffer(bytes(r.token_ids), "<u4")
        assert len(ids) == r.length and (r.start, r.length <= capacity) == (r.piece * capacity, True)
        by_doc.setdefault(r.doc_id, []).append((r.piece, ids.tolist()))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in enumerate(texts):
        parts = [ids for _, ids in sorted(by_doc.pop((k * 37) % len(texts)))]
        assert sum(parts, []) == library.encode(text or "", add_special_tokens=False).ids + [0]
    assert not by_doc
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_no_documents(spark, no_docs):
    assert p.packed_documents(no_docs).count() == 0
