import contextlib
import io

import pytest

from leafline.llm import repeated_passages, secret_ledger
from leafline.workspace import fresh_dir

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture()
def no_broadcasts(spark):
    kept = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def final_plan(df):
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_joins_split_a_text_with_very_many_copies(spark, no_broadcasts):
    # Made-up texts; the credential in the copied one is invented.
    copied = "password = hunter2hunter2 " + " ".join(f"word{k}" for k in range(60))
    rows = [(k, copied if k % 2 else f"text {k} " * 30) for k in range(12000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(24)
    assert "skew=true" in final_plan(secret_ledger.find_secrets(docs, fresh_dir(spark, "ledger")))
    passages = repeated_passages.repeated_passages(docs)
    assert "skew=true" in final_plan(passages)
    assert passages.where("first_doc_id = 1").select("doc_id").distinct().count() == 6000
