import corpus_pipeline
from helpers import documents
from rowkeep.llm import queries


def test_stages_keep_columns_and_drop_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.dtypes, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.dtypes == columns
    tokens = corpus_pipeline.run(spark, folder)
    kept = [r["doc_id"] for r in tokens.collect()]
    assert len(set(kept)) == len(kept)
    assert 0.5 * before < len(kept) < before
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) for r in tokens.collect())


def test_near_duplicates_keep_rows_without_id_and_one_of_repeated_rows(spark):
    docs = documents(spark, ["one text", "one text", "another"])
    nameless = docs.where("doc_id = 2").selectExpr("cast(null as long) doc_id", "text", "lang", "source")
    kept = queries.keep_one_of_each_group(spark, docs.union(docs).union(nameless), "")
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == [(False, 0), (False, 2), (True, None)]
