from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_documents_columns_and_clean_documents(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables).persist()
        assert kept.columns == before, name
        assert kept.count() > 0.7 * docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
    room = packed.groupBy("sequence_id").agg(F.sum("piece_tokens").alias("used"), F.first("sequence_size").alias("size"))
    assert room.where("used > size").count() == 0


def test_odd_rows_go_through_all_stages(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    leak = spark.read.parquet(f"{tables}/benchmark.parquet").first().text
    clean = "A weaver counts the warp threads twice before the loom starts, and once more in the evening."
    rows = [(1, clean), (1, clean), (None, clean), (2, clean), (None, f"Hidden here: {leak}"), (3, f"Hidden here: {leak}"), (4, None), (4, ""), (None, None)]
    odd = spark.createDataFrame([(i, t, "en", "web", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").select(docs.columns)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.limit(0), tables).count() == 0, name
        kept[name] = sorted((r.doc_id or 0 for r in stage(spark, odd, tables).select("doc_id").collect()))
    everything = [0, 0, 0, 1, 1, 2, 3, 4, 4]
    assert kept["toxicity"] == kept["line_dedup"] == kept["packing"] == everything
    assert len(kept["near_dedup"]) == 3 and kept["decontamination"] == [0, 0, 1, 1, 2, 4, 4]
