import numpy as np
import pytest
from tokenizers import Tokenizer

from leafline.llm import token_store as s
from leafline.llm.word_tokens import tokenizer_path
from leafline.workspace import fresh_dir


@pytest.mark.parametrize("unit", ["bit", "byte"])
@pytest.mark.parametrize("count", [0, 1, 7, s.BLOCK_IDS, s.BLOCK_IDS + 3])
def test_chunks_round_trip(unit, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32)
    payload, ends = s.encode_chunk(ids, unit)
    assert (s.decode_chunk(payload, ends, count, unit) == ids).all()


def test_documents_come_back_in_order(spark, docs, texts):
    path = fresh_dir(spark, "store")
    s.write_token_store(docs, path)
    library, start = Tokenizer.from_file(tokenizer_path()), 0
    by_id = {(k * 37) % len(texts): t for k, t in enumerate(texts)}
    for r in s.read_token_store(spark, path).orderBy("doc_id").collect():
        ids = library.encode(by_id.pop(r.doc_id) or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, np.frombuffer(bytes(r.token_ids), "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert not by_id


def test_no_documents(spark, no_docs):
    path = fresh_dir(spark, "store")
    s.write_token_store(no_docs, path)
    assert s.read_token_store(spark, path).count() == 0
