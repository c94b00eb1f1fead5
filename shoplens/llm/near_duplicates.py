"""Near-duplicate documents by weighted MinHash signatures made of hashed darts.

Every element of a set throws the same darts wherever it occurs. A dart has a
height below the element's weight, a coordinate of the signature and an
arrival time. Each coordinate keeps the element whose dart comes first, so two
sets agree on a coordinate with a chance equal to their weighted Jaccard
similarity. Only the earliest darts are thrown, which costs little more than
one dart per coordinate times the logarithm of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.hashing import chunks, mix, plain_bytes, shingle_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 24 bands of 5 rows miss a pair with similarity 0.8 once in 14,000 times.
BANDS, ROWS = 24, 5
# Texts that show which shingles are common; a better guess only saves time.
SAMPLE_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 20
_DRAW = np.uint64(0xA0761D6478BD642F)
_REGION = np.uint64(0xE7037ED1A0B428DB)


def _throw(element, weight, owner, until, size):
    """All darts that arrive before ``until`` of their owner: key (owner and coordinate), time, identity."""
    keys, times, marks = [], [], []
    low, width = 0.0, 1.0
    region = np.array([_REGION])
    while (rows := np.flatnonzero(weight > low)).size:
        state = mix(element[rows] + region)
        time = np.zeros(len(rows))
        while rows.size:
            state = mix(state + _DRAW)
            time = time - np.log((state >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / (size * width)
            early = time <= until[owner[rows]]
            rows, state, time = rows[early], state[early], time[early]
            place = mix(state)
            height = low + width * (mix(place) >> np.uint64(11)).astype(float) * 2.0**-53
            hit = height < weight[rows]
            keys.append(owner[rows][hit] * size + (place[hit] % np.uint64(size)).astype(np.int64))
            times.append(time[hit])
            marks.append(place[hit])
        low, width, region = low + width, low + width, region + _REGION
    return np.concatenate(keys), np.concatenate(times), np.concatenate(marks)


def signatures(
    element: np.ndarray, weight: np.ndarray, owner: np.ndarray, owners: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of ``owners`` weighted sets, and which sets have one (those with positive weight).

    ``element``, ``weight`` and ``owner`` have one entry per element of a set;
    an element given twice counts once, with its greater weight.
    """
    total = np.bincount(owner, weight, owners)
    out = np.zeros((owners, size), np.uint64)
    until = (np.log(size) + 4) / np.where(total > 0, total, 1)
    todo = total > 0
    while todo.any():
        mine = todo[owner]
        key, time, mark = _throw(element[mine], weight[mine], owner[mine], until, size)
        order = np.argsort(-time)
        filled = np.zeros(owners * size, bool)
        filled[key] = True
        out.reshape(-1)[key[order]] = mark[order]
        todo &= ~filled.reshape(owners, size).all(axis=1)
        until = until * 2
    return out, total > 0


def band_keys(texts: list[str], words: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS) -> list:
    """For each text, one hash per band of its signature; None for a text without words."""
    raw = [plain_bytes(t) for t in texts]
    out: list = []
    for part in chunks(np.array([len(t) + 1 for t in raw]), _CHUNK_BYTES):
        shingle, owner = shingle_hashes(raw[part], words)
        signature, known = signatures(shingle, np.ones(len(shingle)), owner, part.stop - part.start, bands * rows)
        key = np.arange(1, bands + 1, dtype=np.uint64)[None, :]
        for row in range(rows):
            key = mix(key * _REGION + signature[:, row::rows])
        out += [k if ok else None for k, ok in zip(key.view(np.int64), known)]
    return out


def _distinct_texts(docs: DataFrame, text: str, id_col: str) -> DataFrame:
    """``doc, copy_of, bands`` per document: the lowest id with the very same text, and the band hashes."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "same": batch["same"], "bands": band_keys(batch["text"].tolist())})

    rows = docs.where(F.col(text).isNotNull()).select(
        F.col(id_col).alias("doc"), F.md5(F.col(text).cast("binary")).alias("same"), F.col(text).alias("text")
    )
    return rows.mapInPandas(sign, "doc long, same string, bands array<long>").checkpoint()


def buckets(text: Column) -> Column:
    """Hashes of each text, of which two near-duplicates have one in common; none for a null text.

    A pair with a similarity of 0.8 has none in common once in 14,000 times,
    equal texts always do. Less similar texts can meet too, so a common bucket
    alone doesn't prove a copy.
    """

    def sign(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, same in batches:
            known = texts.notna()
            keys = band_keys(texts.fillna("").tolist())
            yield pd.Series([[s, *(k if k is not None else ())] if n else [] for s, k, n in zip(same, keys, known)])

    return F.pandas_udf(sign, "array<long>")(text, F.xxhash64(text))


def candidate_pairs(bands: DataFrame) -> DataFrame:
    """``a, b`` (a < b): documents to compare, from ``doc, bands``.

    In each bucket every document is paired with two representatives: the
    lowest id and one drawn by a hash that differs from band to band. A bucket
    thus yields pairs in proportion to its size. What the representatives miss
    is left to ``pairs_between_classes``.
    """
    buckets = bands.select("doc", F.explode("bands").alias("bucket"))
    heads = (
        buckets.groupBy("bucket")
        .agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.min_by("doc", F.xxhash64("doc", "bucket")).alias("drawn"))
        .where("low < high")
    )
    return (
        buckets.join(heads, "bucket")
        .select("doc", F.explode(F.array("low", "drawn")).alias("head")).where("doc <> head")
        .select(F.least("doc", "head").alias("a"), F.greatest("doc", "head").alias("b")).distinct()
    )


def _shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, as 32-bit hashes."""
    raw = [plain_bytes(t) for t in texts]
    for part in chunks(np.array([len(t) + 1 for t in raw]), _CHUNK_BYTES):
        shingle, owner = shingle_hashes(raw[part], words)
        ends = np.searchsorted(owner, np.arange(part.stop - part.start + 1))
        low = (shingle >> np.uint64(32)).astype(np.uint32)
        yield from (np.unique(low[a:b]) for a, b in zip(ends[:-1], ends[1:]))


def similar_pairs(
    pairs: DataFrame, docs: DataFrame, text: str, id_col: str,
    words: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """The ``pairs(a, b)`` whose word shingles have a Jaccard similarity of at least ``min_similarity``."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.tobytes() for s in _shingle_sets(batch["text"].tolist(), words)]
            yield pd.DataFrame({"doc": batch["doc"], "set": sets})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
                if min(len(x), len(y)) < min_similarity * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(shared >= min_similarity * (len(both) - shared))
            yield batch.loc[keep, ["a", "b"]]

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    sets = (
        docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text")).join(ids, "doc")
        .mapInPandas(shingles, "doc long, set binary")
    )
    both = (
        pairs.join(sets.select(F.col("doc").alias("b"), F.col("set").alias("y")), "b")
        .join(sets.select(F.col("doc").alias("a"), F.col("set").alias("x")), "a")
    )
    return both.select("a", "b", "x", "y").mapInPandas(compare, "a long, b long")


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of a sample of ``texts(doc, text)`` hold, sorted, and how many hold each."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.view(np.int32) for s in _shingle_sets(batch["text"].tolist(), words)]
            yield pd.DataFrame({"shingle": np.concatenate([np.zeros(0, np.int32), *sets])})

    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    one_in = -(-total // SAMPLE_BYTES) or 1
    sample = texts.where(F.pmod(F.xxhash64("doc"), F.lit(one_in)) == 0)
    found = sample.mapInPandas(shingles, "shingle int").groupBy("shingle").count().where("count > 1").toPandas()
    shingle = found["shingle"].to_numpy(np.int32).view(np.uint32)
    order = np.argsort(shingle)
    return shingle[order], found["count"].to_numpy(np.int64)[order]


def pairs_between_classes(
    bands: DataFrame, roots: DataFrame, docs: DataFrame, text: str, id_col: str,
    words: int = SHINGLE_WORDS, min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """``a, b``: documents of different classes that may be similar, from ``bands(doc, bands)`` and ``roots(node, root)``.

    Only documents that share a bucket with another class take part. Similar
    sets have one of their rarest shingles in common, early enough in both for
    the rest to reach the similarity. So what thousands of documents share
    brings none of them together, and no similar pair is missed.
    """
    t = min_similarity
    known = bands.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
    buckets = known.select("doc", F.coalesce("root", "doc").alias("class"), F.explode("bands").alias("bucket"))
    mixed = buckets.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    members = buckets.join(mixed.select("bucket"), "bucket").select("doc", "class").distinct()
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text")).join(members, "doc").checkpoint()
    common, holders = _common_shingles(texts, words)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, first = [], []
            for found in _shingle_sets(batch["text"].tolist(), words):
                at = np.minimum(np.searchsorted(common, found), max(0, len(common) - 1))
                held = np.where(common[at] == found, holders[at], 0) if len(common) else np.zeros(len(found))
                few = len(found) - int(np.ceil(t * len(found) - 1e-6)) + 1
                sizes.append(len(found))
                first.append(found[np.argsort(held, kind="stable")][:few].view(np.int32))
            yield pd.DataFrame({"doc": batch["doc"], "class": batch["class"], "size": sizes, "rarest": first})

    rows = (
        texts.mapInPandas(rarest, "doc long, class long, size long, rarest array<int>").checkpoint()
        .select("doc", "class", "size", F.posexplode("rarest").alias("place", "shingle"))
        .withColumn("left", F.col("size") - F.col("place"))
    )
    # Members of a shingle's largest class meet all others, but not each other.
    largest = (
        rows.groupBy("shingle", "class").count().groupBy("shingle")
        .agg(F.max_by("class", "count").alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    )
    rows = rows.join(largest, "shingle").withColumn("main", F.col("class") == F.col("largest")).checkpoint()
    sides = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    smaller = rows.where(F.col("left") * (1 + t) >= F.col("size") * 2 * t - 1e-6).select(
        "shingle", F.explode(sides).alias("main"), F.col("doc").alias("x"), F.col("class").alias("x_class"),
        F.col("size").alias("x_size"), F.col("left").alias("x_left"),
    )
    reach = F.least("x_left", "left") * (1 + t) >= (F.col("x_size") + F.col("size")) * t - 1e-6
    return (
        smaller.join(rows, ["shingle", "main"]).where((F.col("x_class") != F.col("class")) & (F.col("x_size") <= F.col("size")) & reach)
        .select(F.least("x", "doc").alias("a"), F.greatest("x", "doc").alias("b")).distinct()
    )


def near_duplicate_classes(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, class_id`` for every document; ``class_id`` is the lowest id of its class.

    Two documents are linked if their texts are equal or their runs of five
    words have a Jaccard similarity of at least 0.8, compared in lower case and
    without punctuation; a character of a script without spaces, such as
    Chinese, counts as a word. Classes are the connected components. A null text or
    one without words is linked to equal texts only; a null text is alone.
    ``id_col`` must be a long that identifies the rows.
    """
    rows = _distinct_texts(docs, text, id_col)
    heads = rows.groupBy("same").agg(F.min("doc").alias("head"), F.min_by("bands", "doc").alias("bands"))
    bands = heads.select(F.col("head").alias("doc"), "bands")
    roots = connected_components(similar_pairs(candidate_pairs(bands).checkpoint(), docs, text, id_col))
    pairs = pairs_between_classes(bands, roots, docs, text, id_col).checkpoint()
    links = roots.select(F.col("root").alias("a"), F.col("node").alias("b"))
    roots = connected_components(links.unionByName(similar_pairs(pairs, docs, text, id_col)))
    classes = (
        rows.select("doc", "same").join(heads.select("same", "head"), "same")
        .join(roots.withColumnRenamed("node", "head"), "head", "left")
        .select(F.col("doc").alias(id_col), F.coalesce("root", "head").alias("class_id"))
    )
    alone = docs.where(F.col(text).isNull()).select(F.col(id_col), F.col(id_col).alias("class_id"))
    return classes.unionByName(alone)


def keep_one_of_each(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` with the lowest id of each near-duplicate class."""
    classes = near_duplicate_classes(docs, text, id_col)
    return docs.join(classes.where(F.col(id_col) == F.col("class_id")).select(id_col), id_col, "left_semi")
