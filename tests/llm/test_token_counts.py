import sentencepiece

from leafline.llm import token_counts as t
from leafline.llm.word_tokens import tokenizer_path

ODD = ["<s>hi</s> <unk> <0x0A>", "▁▁x ▁y", "a" * 3000, "   x    y\n\n", "\x00a", "12345 6,7.8", "\U0001f600 日本語", "  " * 40]


def test_counts_match_the_library(spark, docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name=t.VOCABULARY_FILE))
    by_id = {(k * 37) % len(texts): x for k, x in enumerate(texts)} | {1000 + k: x for k, x in enumerate(ODD)}
    more = spark.createDataFrame([(1000 + k, x) for k, x in enumerate(ODD)], "doc_id long, text string")
    rows = t.count_tokens(docs.select("doc_id", "text").union(more), limit=100).collect()
    assert len(rows) == len(by_id)
    for r in rows:
        text = by_id[r.doc_id] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100), text


def test_no_documents(no_docs):
    assert t.count_tokens(no_docs).count() == 0
