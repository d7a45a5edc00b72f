import corpus_pipeline
from bizframe.llm import exact_dedup


def test_each_stage_keeps_the_columns_and_acts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf01)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        sizes.append(docs.count())
    assert sizes[1] >= 0.99 * sizes[0]
    assert sizes[2] == exact_dedup.exact_groups(spark.read.parquet(f"{sf01}/documents.parquet")).where("kept").count()
    assert sizes[3] < sizes[2] <= sizes[4] * 1.2
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf01).where("size(tokens) > 0").count() == sizes[4]


def test_stages_take_nulls_and_empty_tables(spark):
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "a", 0), (2, "", "en", "a", 0)],
                                "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd, "").collect()
        assert stage(spark, odd.limit(0), "").count() == 0
