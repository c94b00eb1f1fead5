"""The operators run on the tables of a folder; every job takes ``(spark, tables_folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    exact_search,
    languages,
    licenses,
    lines,
    near_duplicates,
    nearest,
    packing,
    passages,
    pieces,
    toxicity,
    urls,
    vectors,
    whitening,
)
from shoplens.tables import read_table


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that taught nothing, for measuring accuracy.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prototypes = languages.learn_prototypes(docs.where(~held_out))
    predicted = languages.identify_languages(docs, prototypes)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def clean_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    docs = read_table(spark, folder, "documents")
    return lines.remove_shared_lines(docs).select("doc_id", "text", "removed_lines")


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document, to keep text that may not be used out of a collection."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier ones, as counts and a digest."""
    cut = passages.remove_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return cut.select(
        F.col("doc").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences; near-duplicates never share one.

    A sequence takes 2,048 units of four bytes, about a token each. Only
    documents of one shard can meet in a sequence, so near-duplicates are
    told by their common buckets there, and none need be found across shards.
    """
    text = F.col("text")
    sized = read_table(spark, folder, "documents").select(
        "doc_id", "source", packing.token_estimate(text).alias("size"), near_duplicates.buckets(text).alias("buckets")
    )
    return packing.pack_documents(sized.checkpoint(), "size", cluster="buckets")


NEIGHBOURS = 20
QUERY_STEP = 20


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    rows = vectors.usable_vectors(read_table(spark, folder, "embeddings"), "embedding", "vec_id", zero=False)
    return nearest.nearest_neighbours(rows.where(F.col("id") % QUERY_STEP == 0), rows, NEIGHBOURS)


def largest_vector_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector, exactly, with components in 64ths."""
    rows = vectors.usable_vectors(read_table(spark, folder, "embeddings"), "embedding", "vec_id")
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * 64))
    rows = rows.select("id", whole.alias("vector"))
    return exact_search.largest_products(rows.where(F.col("id") % QUERY_STEP == 0), rows, NEIGHBOURS)


WHITENED_COMPONENTS = 4
STEPS_PER_UNIT = 256


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every embedding, one row each.

    Components are rounded down to 256ths before anything is learned, and equal
    vectors count once. ``deviation`` is null where it doesn't fit 64 bits.
    """
    usable = vectors.usable_vectors(read_table(spark, folder, "embeddings"), "embedding", "vec_id")
    rows = whitening.whole_vectors(usable, STEPS_PER_UNIT)
    distinct = rows.select("vector").distinct().checkpoint()
    learned = whitening.fit_whitening(distinct, WHITENED_COMPONENTS)
    share = F.array(*[F.lit(float(v / learned.total_variance)) for v in learned.variances]).cast("array<double>")
    return whitening.whiten(rows, learned).select(
        F.col("id").alias("vec_id"), F.col("deviation").try_cast("long").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(distinct, learned)).alias("identity_error"),
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each web page, by rules on its URL or else by the words in it."""
    pages = read_table(spark, folder, "pages")
    return urls.judge_urls(pages, pages.select(urls.visible_text(F.col("html")).alias("text")))


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document.

    The grades to learn from are 0 for clean texts, 1 for toxic texts of good
    quality and 2 for other toxic texts. At most about ``toxicity.EXAMPLES``
    labelled documents are used, chosen by a hash of their id.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    graded = labels.where(F.col("toxic").isNotNull()).select(
        "doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade")
    )
    number = max(1, graded.count())
    chosen = graded.where(F.pmod(F.xxhash64("doc_id"), F.lit(number)) < toxicity.EXAMPLES)
    model = toxicity.learn_severity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return toxicity.grade_texts(docs, model)


def encode_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token ids of every document, and the digest of what they decode to."""
    table = pieces.read_pieces(model_file or pieces.default_model_file())
    encoded = pieces.encode_texts(read_table(spark, folder, "documents"), table)
    return pieces.decode_tokens(encoded, table).select("doc_id", "tokens", F.md5("text").alias("decoded_md5"))
