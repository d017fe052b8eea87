import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vaultkit.llm import secret_scan
from vaultkit.session import fixed


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_keeps_columns_and_clean_documents(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = fixed(stage(spark, docs, source))
        kept[name] = docs.count()
        if name != "packing":
            assert docs.columns == columns
        if name == "secrets":
            assert secret_scan.scan(docs).where(F.size("secret_spans") > 0).count() == 0
    assert kept["language"] >= kept["near duplicates"] == kept["repeated passages"] == kept["secrets"] > 0
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
