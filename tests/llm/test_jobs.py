"""Every job answers for every row of tables with NULLs and repeated rows."""

import pytest

from vaultkit.llm import jobs


@pytest.mark.parametrize("job, table", [
    (jobs.document_toxicity, "documents"), (jobs.document_near_duplicates, "documents"), (jobs.document_pieces, "documents"),
    (jobs.document_secrets, "documents"), (jobs.document_languages, "documents"), (jobs.repeated_passages, "documents"),
    (jobs.page_verdicts, "pages"), (jobs.embedding_near_duplicates, "embeddings"),
])
def test_one_row_for_each(spark, data_dir, job, table):
    source = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    key = rows.columns[0]
    got = job(spark, source)
    expected = rows.where(f"{key} is not null") if job in (jobs.document_near_duplicates, jobs.embedding_near_duplicates) else rows
    assert sorted(map(str, (r[0] for r in got.select(key).collect()))) == sorted(map(str, (r[0] for r in expected.select(key).collect())))


def test_packing_and_search_answer(spark, data_dir):
    source = f"{data_dir}/odd"
    pieces = jobs.packed_sequences(spark, source)
    documents = spark.read.parquet(f"{source}/documents.parquet")
    assert pieces.where("piece = 0").count() == documents.count()
    assert jobs.nearest_vectors(spark, source).where("rank = 1").count() > 0
