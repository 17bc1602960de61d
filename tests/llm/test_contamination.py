import random
import re

from leafline.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower().decode())


def expected(text, items):
    held, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        starts = [i for i in range(len(held) - n + 1) if tuple(held[i:i + n]) in windows]
        hit |= {i + k for i in starts for k in range(n)}
        if starts and item_id is not None:
            ids.add(str(item_id))
    return len(held), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(held)


def test_matches_a_plain_search(spark, docs, texts):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(40)] + ["é", "Of", "the"] * 5
    benchmark = [(k, " ".join(rng.choices(vocabulary, k=n))) for k, n in enumerate([1, 2, 5, 12, 13, 14, 30, 60])]
    benchmark += [(20, benchmark[6][1]), (20, benchmark[6][1]), (21, None), (22, "  "), (None, benchmark[7][1]), (23, texts[0]), (24, "the of"), (25, "the the the")]
    made = [texts[1] + " " + b + " end" for _, b in benchmark if b] + [benchmark[6][1].upper() + "." + benchmark[7][1][5:], benchmark[7][1] * 2, "the " * 30]
    made += [benchmark[6][1][:60] + " gap " + benchmark[6][1][60:]]
    rows = list(enumerate(texts + made + [made[3]]))
    got = c.contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == expected(rows[r.doc_id][1], benchmark), rows[r.doc_id]
        assert r.n_items == len(r["items"])


def test_passages_across_blocks_of_long_texts(spark):
    rng = random.Random(9)
    item = [f"w{k}" for k in range(700)]
    fill = [rng.choice(["the", "of", "anner"]) for _ in range(3000)]
    size = c.BLOCK_WORDS
    made = [fill[:size - k] + item[:n] + fill[:40] for k, n in ((1, 13), (12, 13), (13, 13), (0, 14), (5, 12), (7, 700))] + [item[300:] + fill, fill]
    rows = [(k, " ".join(m)) for k, m in enumerate(made)]
    benchmark = [(1, " ".join(item)), (2, "the"), (3, "of the")]
    got = c.contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == expected(rows[r.doc_id][1], benchmark), r.doc_id


def test_near_matches_are_counted_apart(spark):
    item = [f"w{k}" for k in range(40)]
    changed = ["other" if k % 6 == 5 else w for k, w in enumerate(item)]
    apart = [x for w in item for x in (w, *["gap"] * 30)]
    # The words missing from the changed texts are the most frequent ones elsewhere, so they are not the rare ones.
    rows = [(1, " ".join(changed)), (2, " ".join(item)), (3, " ".join(apart)), (4, "w1 w2"), (5, None), (6, "x y " + " ".join(changed[:20] + ["and"] + changed[20:])),
            (8, " ".join(item[5::6] * 3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = c.contamination(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_items, r.n_near) for r in got} == {1: (0, 1), 2: (1, 0), 3: (0, 0), 4: (0, 0), 5: (0, 0), 6: (0, 1), 8: (0, 0)}


def test_filter_keeps_clean_rows(spark, docs, no_docs):
    benchmark = spark.createDataFrame([(1, "no such passage here")], "item_id long, text string")
    assert c.drop_contaminated(docs, benchmark).count() == docs.count()
    assert c.drop_contaminated(docs, benchmark).columns == docs.columns
    assert c.drop_contaminated(no_docs, benchmark).count() == 0
    assert c.drop_contaminated(docs, benchmark.where("item_id = 0")).count() == docs.count()


def test_real_tables(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    benchmark = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    held = {r.doc_id: r.text for r in docs.collect()}
    got = c.contamination(docs, spark.read.parquet(f"{base}/benchmark.parquet")).collect()
    assert any(r.contaminated for r in got)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == expected(held[r.doc_id], benchmark)
