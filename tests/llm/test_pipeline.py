"""The stages in order over a small stored table."""

from __future__ import annotations

import corpus_pipeline
from conftest import table_dir


def test_all_stages(spark):
    root = table_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows = {r["doc_id"] for r in docs.collect()}
    result = corpus_pipeline.run(spark, root).collect()
    assert result and {r["doc_id"] for r in result} <= rows
    assert all(r["exact"] and r["n_tokens"] == len(r["ids"]) for r in result)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), root).schema.names == docs.schema.names
