"""The stages of the corpus pipeline, one after the other on a small table."""

import corpus_pipeline

from ephysflow.llm.text import stored


def test_one_document_of_each_group_stays_when_ids_repeat(spark):
    a, b = " ".join(f"apple{i}" for i in range(50)), " ".join(f"stone{i}" for i in range(50))
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (2, b), (3, b), (1, "else")], "doc_id long, text string")
    kept = corpus_pipeline.keep_distinct(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == sorted([(1, a), (2, b), (1, "else")])


def test_contaminated_documents_go_by_id_and_text(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"so {passage}"), (1, "clean"), (None, passage), (None, "clean too"), (2, None), (3, "")],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert set(map(tuple, kept)) == {(1, "clean"), (None, "clean too"), (2, None), (3, "")}


def test_pipeline_of_odd_documents_leaves_one_table(spark, data_dir, tmp_path, monkeypatch):
    """Null, empty, repeated and very long texts; then no documents at all."""
    monkeypatch.setattr("ephysflow.session.shared_root", lambda spark: f"{tmp_path}/shared")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet").write.parquet(f"{tmp_path}/in/{table}.parquet")
    good = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").join(
        spark.read.parquet(f"{data_dir}/sf0.001/labels.parquet").where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    odd = spark.createDataFrame([(None, None), (None, None), (-1, ""), (-2, None), (-3, "long text " * 50_000)], "doc_id long, text string")
    docs = good.unionByName(good.limit(20)).unionByName(odd, allowMissingColumns=True)
    docs.select(good.columns).write.parquet(f"{tmp_path}/in/documents.parquet")
    encoded = corpus_pipeline.run(spark, f"{tmp_path}/in")
    assert 0.5 * good.count() < encoded.count() == encoded.dropDuplicates(["doc_id"]).count()
    assert len(list((tmp_path / "shared").iterdir())) == 1
    docs.limit(0).select(good.columns).write.mode("overwrite").parquet(f"{tmp_path}/in/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/in").count() == 0


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    columns, n = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns
        assert 0.5 * n < docs.count() <= n
    assert docs.join(labels.where("quality = 0"), "doc_id").count() == 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert encoded.count() == docs.count()
    assert encoded.where("size(pieces) > 0").count() == docs.where("length(text) > 0").count()
