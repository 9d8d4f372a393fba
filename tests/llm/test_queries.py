"""Every corpus query and the pipeline on small tables, filled and empty."""

import inspect

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapsewatch.llm import queries
from tests.llm.cases import corpus, prose

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
TABLES = {"documents": DOCS, "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string",
          "embeddings": "vec_id long, embedding array<float>, label int"}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [n for n, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__
                                  and [*inspect.signature(f).parameters] == ["spark", "sf_dir"] and n != "learned_toxicity"])
def test_empty_tables_give_no_rows(spark, empty, name):
    assert getattr(queries, name)(spark, empty).count() == 0


def test_the_pipeline_keeps_clean_documents(spark, tmp_path, empty):
    # Invented insults mark the toxic documents.
    docs = [d[:5] for d in corpus()[:-2]]
    docs += [(200 + k, prose(500 + k, 40) + (" zorgface blemhead" if k % 3 == 0 else ""), "en", "s1", None) for k in range(90)]
    labels = [(d[0], 1, int("zorgface" in (d[1] or ""))) for d in docs]
    spark.createDataFrame(docs, DOCS).withColumn("size", F.lit("kept")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, TABLES["labels"]).write.parquet(f"{tmp_path}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, corpus_pipeline.staged(stage(spark, kept, str(tmp_path)), "test_stage")
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        if name == "toxicity":
            toxic = {i for i, _, t in labels if t}
            assert len(ids & toxic) <= 2 and len({d[0] for d in docs} - toxic - ids) <= 2
        if name == "near duplicates":
            assert 0 in ids and not ids & {8, 9}
        if name != "pieces":
            assert kept.columns == columns and ids <= {r.doc_id for r in before.select("doc_id").collect()}
    assert {"ids", "begins", "ends", "decoded"} <= set(kept.columns) and kept.count() > 60
    assert corpus_pipeline.run(spark, empty).count() == 0
