import random

import pytest

WORDS = "the of and anner thion onder ealt brint shou wherth éauon straße niño 東京 it's a.b x-1 IS Over".split()


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: ordinary ones, copies, near copies and odd ones."""
    rng = random.Random(7)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(1, 200))) for _ in range(60)]
    near = [prose[3] + " " + w for w in WORDS[:5]]
    odd = [None, "", " ", "\n\n", "\t a \x0b b\x0c", "x" * 5000, "word " * 3000, "0", "ÀÉ ß Σ", "a\x1cb \x85c", "one\ntwo\none\n\ntwo\n", "| ### $$$"]
    return prose + prose[:7] + near + odd + odd[:4]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids in another order, extra columns and a row without an id."""
    rows = [((k * 37) % len(texts), t, "src0", None if t is None else len(t), "extra") for k, t in enumerate(texts)]
    assert len({r[0] for r in rows}) == len(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, words string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
