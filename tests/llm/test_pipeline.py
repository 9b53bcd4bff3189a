import os

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    clean = spark.createDataFrame([(90_001, " ".join(f"clean{i}" for i in range(60)), None, None, None)], docs.schema)
    current = docs.union(clean)
    for name, stage in STAGES[:-1]:
        result = stage(spark, current, sf_small)
        assert [(f.name, f.dataType) for f in result.schema] == [(f.name, f.dataType) for f in docs.schema], name
        current = spark.createDataFrame(result.collect(), docs.schema)
        assert current.where("doc_id = 90001").first().text == clean.first().text
        assert stage(spark, current.limit(0), sf_small).count() == 0, name
    packed = STAGES[-1][1](spark, current, sf_small)
    assert packed.select("doc_id").distinct().count() == current.count()


def test_run(spark, sf_small):
    packed = run(spark, sf_small)
    assert {"doc_id", "sequence_id", "offset", "length", "ids"} <= set(packed.columns)
    assert packed.count() > 0 and packed.where("ids is null or size(ids) != length").count() == 0
