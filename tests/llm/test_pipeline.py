"""The corpus pipeline on small tables: every stage keeps what it should."""

import re

import corpus_pipeline
from tests.conftest import data_dir
from tests.test_plans import plan


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        docs = kept
    assert docs.count() > before / 2


def test_run_places_every_remaining_document(spark):
    placed = corpus_pipeline.run(spark, data_dir("odd"))
    assert placed.count() > 0 and placed.where("bin_id is null").count() == 0


def test_language_stage_keeps_repeated_rows_and_extra_columns(spark):
    rows = [(1, "some english text here", None, "a")] * 3 + [(2, "more english text", "en", "b"), (3, None, "en", "c"), (4, "123", None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(1, rows[0][1], "en", "a")] * 3 + [rows[3]]


def test_language_stage_judges_each_text_once(spark):
    docs = spark.createDataFrame([(1, "some english text here", "en")], "doc_id long, text string, lang string")
    text = plan(corpus_pipeline.keep_known_languages(spark, docs, ""))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", text, re.M)) == 1
