"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_folder)`` and returns the documents it
keeps, with the columns of ``documents``; the last returns where each document
goes in the training sequences. ``run`` writes every stage's result to the
shared folder and feeds it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import languages, lines, near_duplicates, packing, passages
from shoplens.session import run_folder
from shoplens.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in any language; fill in a missing ``lang``.

    Each row is judged on its own text, so repeated rows stay as they are and
    extra columns may have any name.
    """
    predicted = languages.language_of(languages.learn_prototypes(docs), F.col("text"))
    judged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), predicted.alias("found"))
    known = judged.where(F.col("found.lang_pred") != languages.UNKNOWN)
    lang = F.coalesce("row.lang", "found.lang_pred").alias("lang")
    return known.select(*[lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def _with_text(docs: DataFrame) -> DataFrame:
    """Documents that still have text, with ``n_chars`` brought up to date."""
    return docs.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast("long"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sources share; drop documents that had no other text."""
    return _with_text(lines.remove_shared_lines(docs).select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds; drop documents that had no other text."""
    cut = passages.remove_repeated_passages(docs).select(
        F.col("doc").alias("doc_id"), passages.as_text(F.col("kept"), F.col("removed")).alias("text")
    )
    return _with_text(docs.drop("text").join(cut, "doc_id").select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences."""
    sized = docs.select(
        "doc_id", "source", packing.token_estimate(F.col("text")).alias("tokens"), F.xxhash64("text").alias("cluster")
    )
    return packing.pack_documents(sized, "tokens")


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_boilerplate),
    ("near duplicates", remove_near_duplicates),
    ("passages", remove_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs, base = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
