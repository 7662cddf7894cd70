import corpus_pipeline
from corpus import ODD, frame

from goldleaf.session import stored


def test_stages_keep_columns_of_odd_documents(spark, sf001):
    docs = frame(spark, ODD + [ODD[0]])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stored(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before, name
    assert [r.doc_id for r in docs.where("text LIKE 'The%quick%'").collect()] in ([1], [])
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() >= docs.count()


def test_whole_run(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < known.count()
