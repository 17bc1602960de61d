import corpus_pipeline
from leafline.llm.frames import staged


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    good = {r.doc_id for r in spark.read.parquet(f"{base}/labels.parquet").where("quality = 1 AND toxic = 0").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = staged(stage(spark, docs, base), name)
        assert out.columns == docs.columns
        before, after = ({r.doc_id: r.text for r in d.collect()} for d in (docs, out))
        assert after and after.keys() <= before.keys()
        if name == "quality":
            assert len(after.keys() & good) > 0.9 * len(good) and len(after) < len(before)
        elif name == "secrets":
            assert after.keys() == before.keys()
        docs = out
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_pass_every_stage(spark, docs, no_docs, data_dir):
    base = f"{data_dir}/sf0.001"
    nulls = docs.limit(3).selectExpr("cast(null as bigint) as doc_id", "cast(null as string) as text", "source", "n_chars", "words")
    for table in (docs.union(docs).union(nulls), no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = staged(stage(spark, table, base), name)
            assert out.columns == docs.columns and out.count() <= table.count()
