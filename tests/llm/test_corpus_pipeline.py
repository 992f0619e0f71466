"""The corpus pipeline's stages, one after the other, on small tables."""

from __future__ import annotations

import importlib.util
from pathlib import Path

import pytest

SPEC = importlib.util.spec_from_file_location("corpus_pipeline", Path(__file__).resolve().parents[2] / "corpus_pipeline.py")
corpus_pipeline = importlib.util.module_from_spec(SPEC)
SPEC.loader.exec_module(corpus_pipeline)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_keep_columns_and_only_take_away(spark, data_root, scratch, name):
    folder = data_root / name
    if not folder.exists():
        pytest.skip("no such data set")
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    columns = docs.dtypes
    for stage, function in corpus_pipeline.STAGES:
        before = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        function(spark, docs, str(folder)).write.parquet(f"{scratch}/{stage}")
        docs = spark.read.parquet(f"{scratch}/{stage}")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= set(before)
        if stage != "packing":
            assert docs.dtypes == columns
            assert 0.5 * len(before) < len(ids)
    assert ids == set(before)  # packing leaves no document out


def test_empty_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).limit(0)
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs, str(data_root / "sf0.001")).count() == 0
