import random
import re
from collections import Counter

from leafline.llm import quality as q


def expected(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def check(rows, held):
    for r in rows:
        got = (r.q.n_words, r.q.word_chars, r.q.n_symbols, r.q.n_dup_lines, r.q.n_repeat_words, r.q.base_failed)
        assert got == expected(held[r.doc_id]), held[r.doc_id]
        assert r.q.kept == (not r.q.base_failed and r.q.score >= q.MIN_SCORE)


def test_rule_counts_match_plain_python(spark, docs, texts):
    got = q.judged(docs, docs.select("doc_id").limit(20), "q")
    assert got.columns == [*docs.columns, "q"]
    rows = got.collect()
    assert len(rows) == len(texts)
    check(rows, {(k * 37) % len(texts): t for k, t in enumerate(texts)})


def test_real_tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    check(q.judged(docs, q.trusted_ids(spark, base), "q").collect(), {r.doc_id: r.text for r in docs.collect()})


def test_scores_favour_trusted_words(spark):
    rows = [(k, "good calm words here " * 5 if k % 2 else "junk noise spam trash " * 5) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = q.judged(docs, docs.where("doc_id % 2 = 1").select("doc_id"), "q").collect()
    assert all((r.q.score > 0) == bool(r.doc_id % 2) for r in got)


def test_no_documents(no_docs, docs):
    assert q.judged(no_docs, docs.select("doc_id"), "q").count() == 0


def prose(seed, n=100):
    """Made-up text of n words; some words are much more common than others."""
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.5)) % 3000}" for _ in range(n))


def test_few_trusted_documents_do_not_reject_the_others(spark):
    docs = spark.createDataFrame([(k, prose(k)) for k in range(300)], "doc_id long, text string")
    got = q.judged(docs, docs.where("doc_id < 15").select("doc_id"), "q")
    assert all(r.q.kept or r.q.base_failed for r in got.collect())


def test_many_copies_of_a_clean_text_are_kept(spark):
    docs = spark.createDataFrame([(k, prose(min(k, 300))) for k in range(2000)], "doc_id long, text string")
    got = q.judged(docs, docs.where("doc_id < 200").select("doc_id"), "q")
    assert all(r.q.kept for r in got.collect() if r.doc_id >= 300)


def test_a_few_insults_reject_a_long_text(spark):
    # Made up for the test: plain texts, every third one with two insults.
    rows = [(k, prose(k, 400) + (" you idiot and moron" if k % 3 == 0 else " you and")) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = docs.where("doc_id < 90").select("doc_id")
    got = q.judged(docs, known.where("doc_id % 3 > 0"), "q", known.where("doc_id % 3 = 0")).collect()
    assert not any(r.q.base_failed for r in got) and all(r.q.kept == (r.doc_id % 3 > 0) for r in got)
