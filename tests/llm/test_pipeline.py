"""Every pipeline stage on odd rows, clashing column names and an empty table."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import LINE

CLASHING = ("kept", "score", "n_words", "component_id", "row_key", "ids")


@pytest.fixture(scope="module")
def tables(spark, odd_docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(1, 9)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "an item that no document of this made-up table holds"), (2, None)], "item_id long, text string")
    for name, df in (("documents", odd_docs), ("labels", labels), ("benchmark", items)):
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_and_survives_odd_rows(spark, odd_docs, no_docs, tables, name, stage):
    docs = odd_docs.withColumns({c: F.lit(c) for c in CLASHING})
    out = stage(spark, docs, tables)
    rows = out.collect()
    assert len(rows) <= 10 or name == "packing"
    if name != "packing":
        assert out.columns == docs.columns
        assert all(r[c] == c for r in rows for c in CLASHING)
    assert stage(spark, no_docs, tables).count() == 0


def test_one_document_of_each_group_stays(spark, odd_docs, tables):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_docs, tables).collect()
    assert sum(r["text"] == LINE for r in kept) == 1
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 1, 3, 4, 5, 6, 7, 8]


def test_all_stages_in_a_row(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"]
    assert all(len(r["ids"]) == r["length"] for r in packed.collect())
