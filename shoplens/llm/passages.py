"""Removal of passages that an earlier document already holds, byte by byte.

Suffixes of all documents are sorted, so that those with equal beginnings stand
together. Passes over the documents keep the sort small and spread out:

1. Every window of ``length`` bytes names the least hash among its shorter
   grams. Equal windows name the same one, so only windows whose gram occurs in
   two documents can repeat.
2. Neighbouring windows that name the same gram form a stretch. If an earlier
   document holds the whole stretch, all its windows are settled.
3. The text of each other stretch goes, once, to a bucket chosen by its gram.
   There the suffixes that begin in it are sorted, and compared byte by byte
   where their hashes agree. A gram that thousands of stretches name, such as a
   common phrase in ever different texts, would crowd one bucket. Its windows go
   one by one to buckets chosen by their own hashes.

Documents are handled in groups of consecutive ids. A group sends each hash
once, so a passage that a third of all documents hold costs a bucket one entry
per group, and the first group that holds a hash settles it for all later ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.hashing import PrefixHash, chunks, mix
from shoplens.llm.suffixes import sort_suffixes

MIN_BYTES = 50
GROUP_BYTES = 4 << 20
BUCKET_ENTRIES = 1 << 18
# A gram that more stretches name than this is spread over many buckets.
CROWDED = 1 << 12
_CHUNK_BYTES = 1 << 19
# Bytes of each hash sent besides its bucket. A false match in step 1 only costs
# time; in step 2 it has a chance of about 4 in 10**12 per hash at any size, as
# buckets hold a constant number of hashes.
_SENT_BYTES = {1: 4, 2: 7}
# The buckets of step 1 also answer which grams are crowded, under this number.
_CROWDED_STEP = 4

RESULT = "doc long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
_MASK = "group long, bucket long, step int, mask binary"
_HASHES = "bucket long, group long, hashes binary, repeated binary, named binary"
_TEXTS = "bucket long, group long, texts binary, sizes binary, docs binary, grams binary"


class Stretches(NamedTuple):
    """Stretches of windows in some documents that lie one after another."""

    hashes: PrefixHash
    first: np.ndarray  # start of the first window
    last: np.ndarray  # start of the last window
    doc: np.ndarray
    begin: np.ndarray  # start of the document
    gram: np.ndarray  # hash of the gram that the windows name
    crowded: np.ndarray  # whether too many stretches name it for one bucket

    def where(self, keep: np.ndarray) -> Stretches:
        return Stretches(self.hashes, *(column[keep] for column in self[1:]))

    def whole(self, length: int) -> np.ndarray:
        return self.hashes.of(self.first, self.last + length)


def _each(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``count`` consecutive numbers from each ``start``, and which start each belongs to."""
    owner = np.repeat(np.arange(len(count)), count)
    return np.arange(len(owner)) + (start - np.cumsum(count) + count)[owner], owner


def _least_of_run(values: np.ndarray, run: int) -> np.ndarray:
    """The minimum of every ``run`` consecutive values."""
    width = 1
    while width * 2 <= run:
        values = np.minimum(values[: len(values) - width], values[width:])
        width *= 2
    rest = run - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _stretches(raw: list[bytes], number: int, length: int) -> Stretches:
    """All windows of consecutive documents, the first of which has the index ``number``."""
    data = np.frombuffer(b"".join(raw), np.uint8)
    hashes, sizes = PrefixHash(data), np.array([len(t) for t in raw])
    gram = max(1, length * 4 // 7)
    least = _least_of_run(hashes.windows(gram), length - gram + 1) if len(data) >= length else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(len(raw)), sizes)[: len(least)]
    ends = np.cumsum(sizes)
    # Least hashes are small; mixed again, they spread over all buckets.
    new = np.flatnonzero((np.diff(least, prepend=~least[:1]) != 0) | (np.diff(doc, prepend=-1) != 0))
    doc = doc[new]
    last = np.minimum(np.append(new[1:], len(least))[: len(new)] - 1, ends[doc] - length)
    out = Stretches(hashes, new, last, doc + number, (ends - sizes)[doc], mix(least[new]), np.zeros(len(new), bool))
    return out.where(last >= new)


def _raw_texts(rows: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
    rows = rows.sort_values("doc", ignore_index=True)
    return rows["doc"].to_numpy(), [("" if t is None else t).encode("utf-8", "surrogatepass") for t in rows["text"]]


def _in_parts(raw: list[bytes]) -> Iterator[slice]:
    return chunks(np.array([len(t) for t in raw]), _CHUNK_BYTES)


def _distinct(values: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, whether each occurs in more than one document (``docs`` ascend), and how often."""
    order = np.argsort(values, kind="stable")
    values, docs = values[order], docs[order]
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]) != 0)
    last = np.append(first[1:], len(values)) - 1
    last = last[: len(first)]
    return values[first], docs[first] != docs[last], last - first + 1


def _group_stretches(raw: list[bytes], length: int) -> list[Stretches]:
    return [_stretches(raw[part], part.start, length) for part in _in_parts(raw)]


def _joined(arrays: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *arrays])


def _grams(parts: list[Stretches]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _distinct(_joined([p.gram for p in parts], np.uint64), _joined([p.doc for p in parts], np.int64))


def _wholes(parts: list[Stretches], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _distinct(_joined([p.whole(length) for p in parts], np.uint64), _joined([p.doc for p in parts], np.int64))


def _suspects(parts: list[Stretches], masks: pd.DataFrame, bits: int) -> list[Stretches]:
    """The stretches whose gram occurs in two documents."""
    grams, _, _ = _grams(parts)
    shared, crowded = (grams[_answers(masks, step, grams, bits)] for step in (1, _CROWDED_STEP))
    return [p._replace(crowded=_is_in(p.gram, crowded)).where(_is_in(p.gram, shared)) for p in parts]


def _spread(part: Stretches, held: np.ndarray, length: int) -> Stretches:
    """``part`` with the windows of crowded grams one by one, named by their own hashes; ``held`` stretches stay whole."""
    single = part.crowded & ~_is_in(part.whole(length), held)
    first, owner = _each(part.first, np.where(single, part.last - part.first + 1, 1))
    part, single = part.where(owner), single[owner]
    part = part._replace(first=first, last=np.where(single, first, part.last))
    return part._replace(gram=np.where(single, part.whole(length), part.gram))


def _buckets(values: np.ndarray, bits: int) -> np.ndarray:
    """Where each of 2**bits buckets of sorted hashes begins, and the end."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(values, edges), [len(values)]])


def _send(
    group: int, values: np.ndarray, repeated: np.ndarray, count: np.ndarray, bits: int, step: int
) -> pd.DataFrame:
    at, width = _buckets(values, bits), _SENT_BYTES[step]
    sent = (values << np.uint64(bits)) >> np.uint64(64 - 8 * width)
    sent = sent.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    # How often a hash occurs matters in step 1 only, and only as a power of two.
    named = np.ceil(np.log2(count)).astype(np.uint8) if step == 1 else np.zeros(0, np.uint8)
    rows = [
        (bucket, group, sent[a:b].tobytes(), np.packbits(repeated[a:b]).tobytes(), named[a:b].tobytes())
        for bucket, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a
    ]
    return pd.DataFrame(rows, columns=["bucket", "group", "hashes", "repeated", "named"])


def _answers(masks: pd.DataFrame, step: int, values: np.ndarray, bits: int) -> np.ndarray:
    """The buckets' answers for ``values``, in their order."""
    at, out = _buckets(values, bits), np.zeros(len(values), bool)
    mine = masks[masks["step"] == step]
    for bucket, mask in zip(mine["bucket"], mine["mask"]):
        a, b = at[bucket], at[bucket + 1]
        out[a:b] = np.unpackbits(np.frombuffer(mask, np.uint8), count=b - a)
    return out


def _is_in(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


class Texts(NamedTuple):
    """The suspect stretches of a group, and the distinct texts among them that no earlier group holds."""

    start: np.ndarray  # of each stretch in its document
    count: np.ndarray  # windows of each stretch
    doc: np.ndarray
    text: np.ndarray  # number of the stretch's text; texts are sorted by gram
    first: np.ndarray  # stretch that stands for each text: one of the first document with it
    gram: np.ndarray
    open: np.ndarray  # texts that no earlier group holds


def _texts(parts: list[Stretches], masks: pd.DataFrame, bits: int, length: int) -> Texts:
    wholes, _, _ = _wholes(parts, length)
    held = wholes[_answers(masks, 2, wholes, bits)]
    parts = [_spread(p, held, length) for p in parts]
    whole, gram = _joined([p.whole(length) for p in parts], np.uint64), _joined([p.gram for p in parts], np.uint64)
    order = np.lexsort((whole, gram))
    new = np.diff(whole[order], prepend=~whole[order][:1]) != 0
    text = np.zeros(len(order), np.int64)
    text[order] = np.cumsum(new) - 1
    first = order[new]
    return Texts(
        _joined([p.first - p.begin for p in parts], np.int64), _joined([p.last - p.first + 1 for p in parts], np.int64),
        _joined([p.doc for p in parts], np.int64), text, first, gram[first], ~_is_in(whole[first], held),
    )


def _send_texts(group: int, raw: list[bytes], found: Texts, bits: int, length: int) -> pd.DataFrame:
    data, sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([len(t) for t in raw])
    sent, gram = found.first[found.open], found.gram[found.open]
    doc, size = found.doc[sent], found.count[sent] + length - 1
    begin, at = (np.cumsum(sizes) - sizes)[doc] + found.start[sent], _buckets(gram, bits)
    rows = [
        (bucket, group, data[_each(begin[a:b], size[a:b])[0]].tobytes(), size[a:b].tobytes(), doc[a:b].tobytes(), gram[a:b].tobytes())
        for bucket, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a
    ]
    return pd.DataFrame(rows, columns=["bucket", "group", "texts", "sizes", "docs", "grams"])


def _repeated_windows(found: Texts, masks: pd.DataFrame, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and document of every window that an earlier document holds."""
    count = found.count[found.first]
    sent = np.where(found.open, count, 0)
    place = np.cumsum(sent) - sent
    at, mine = _buckets(found.gram, bits), masks[masks["step"] == 3]
    edges = np.append(place, sent.sum())[at]
    answer = np.zeros(sent.sum(), bool)
    for bucket, mask in zip(mine["bucket"], mine["mask"]):
        a, b = edges[bucket], edges[bucket + 1]
        answer[a:b] = np.unpackbits(np.frombuffer(mask, np.uint8), count=b - a)
    # Later documents with the same text repeat all of it.
    settled = ~found.open[found.text] | (found.doc > found.doc[found.first][found.text])
    start, stretch = _each(found.start, found.count)
    repeated = settled[stretch]
    left = np.flatnonzero(~repeated)
    owner = stretch[left]
    repeated[left] = answer[place[found.text[owner]] + start[left] - found.start[owner]]
    return start[repeated], found.doc[stretch[repeated]]


def _compare_texts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """One bucket's answer to each group: which windows of its texts does an earlier document hold?"""
    rows = rows.sort_values("group", ignore_index=True)
    size, doc = (np.frombuffer(b"".join(rows[c]), np.int64) for c in ("sizes", "docs"))
    gram = np.frombuffer(b"".join(rows["grams"]), np.uint64)
    texts = np.array([len(s) // 8 for s in rows["sizes"]])
    holder = np.repeat(np.arange(len(rows)), texts) << 32 | doc
    at, text = _each(np.cumsum(size) - size, size - length + 1)
    # A gram that only one text names has nothing to be compared with.
    _, kind, named = np.unique(gram, return_inverse=True, return_counts=True)
    some = np.flatnonzero((named > 1)[kind][text])
    some = some[np.argsort(holder[text[some]], kind="stable")]
    order, equal = sort_suffixes(np.frombuffer(b"".join(rows["texts"]), np.uint8), at[some], kind[text[some]], length)
    order = some[order]
    earliest = np.flatnonzero(~equal)[np.cumsum(~equal) - 1]
    out = np.zeros(len(at), bool)
    out[order] = holder[text[order]] > holder[text[order[earliest]]]
    cuts = np.split(out, np.cumsum(np.bincount(np.repeat(np.arange(len(rows)), texts)[text], minlength=len(rows)))[:-1])
    return pd.DataFrame(
        {"group": rows["group"], "bucket": rows["bucket"], "step": 3, "mask": [np.packbits(c).tobytes() for c in cuts]}
    )


def _settle(rows: pd.DataFrame, step: int, most: int = 0) -> pd.DataFrame:
    """One bucket's answer to each group.

    Step 1: is the hash in two documents, and does it occur more than about
    ``most`` times? Step 2: is it in an earlier group?
    """
    rows = rows.sort_values("group", ignore_index=True)
    width = _SENT_BYTES[step]
    sizes = np.array([len(h) // width for h in rows["hashes"]])
    padded = np.zeros((sizes.sum(), 8), np.uint8)
    padded[:, :width] = np.frombuffer(b"".join(rows["hashes"]), np.uint8).reshape(-1, width)
    values = padded.view("<u8").ravel()
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.diff(ordered, prepend=~ordered[:1]) != 0
    if step == 1:
        repeated = np.concatenate(
            [np.unpackbits(np.frombuffer(r, np.uint8), count=n) for r, n in zip(rows["repeated"], sizes)]
        ).astype(bool)
        often = 2.0 ** np.frombuffer(b"".join(rows["named"]), np.uint8)[order]
        crowded = np.add.reduceat(often, np.flatnonzero(first)) > most
        answers = {1: repeated[order] | ~first | ~np.append(first[1:], True), _CROWDED_STEP: crowded[np.cumsum(first) - 1]}
    else:
        answers = {step: ~first}
    masks = []
    for number, answer in answers.items():
        out = np.zeros(len(values), bool)
        out[order] = answer
        cuts = np.split(out, np.cumsum(sizes)[:-1])
        masks += [(g, b, number, np.packbits(c).tobytes()) for g, b, c in zip(rows["group"], rows["bucket"], cuts) if c.any()]
    return pd.DataFrame(masks, columns=["group", "bucket", "step", "mask"])


def _covered(starts: np.ndarray, length: int) -> np.ndarray:
    """``start, end`` of each run of bytes covered by windows at the sorted ``starts``."""
    gap = np.flatnonzero(np.diff(starts) > length)
    begin = np.concatenate([starts[:1], starts[gap + 1]])
    end = np.concatenate([starts[gap], starts[-1:]]) + length
    return np.stack([begin, end], axis=1)


def group_starts(texts: DataFrame, group_bytes: int) -> np.ndarray:
    """The first id of each group of consecutive ids with ``group_bytes`` of text, in order.

    A group may exceed that by its last document. Only ids and sizes are sorted: tasks take ranges
    of ids, and a running sum of bytes numbers the groups of each range. The
    result takes eight bytes a group: 200 MB for 100 TB in groups of 4 MB.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size")
    sizes = texts.where("doc IS NOT NULL").groupBy("doc").agg(size).repartitionByRange("doc")
    earlier = Window.partitionBy("range").orderBy("doc").rowsBetween(Window.unboundedPreceding, -1)
    number = F.floor(F.coalesce(F.sum("size").over(earlier), F.lit(0)) / group_bytes)
    groups = sizes.withColumn("range", F.spark_partition_id()).select("doc", "range", number.alias("number"))
    starts = groups.groupBy("range", "number").agg(F.min("doc").alias("start")).select("start").toPandas()
    return np.sort(starts["start"].to_numpy(np.int64))


def remove_repeated_passages(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id", length: int = MIN_BYTES
) -> DataFrame:
    """``doc, n_bytes, removed, kept`` of every document.

    A byte is removed if it lies in a string of ``length`` UTF-8 bytes that also
    starts in a document with a lower id. ``removed`` lists the maximal runs of
    such bytes as ``start, end``; ``kept`` joins the other bytes. Null texts
    count as empty. ``id_col`` must be a long that identifies the rows.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = max(1, (total // 16 // BUCKET_ENTRIES).bit_length())
    by_id = docs.select(F.col(id_col).alias("doc"), F.col(text).alias("text"))
    starts = docs.sparkSession.sparkContext.broadcast(group_starts(by_id, GROUP_BYTES))

    def number(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts.value, ids.to_numpy(), side="right"))

    group = F.pandas_udf(number, "long")(F.coalesce("doc", F.lit(0).cast("long")))
    rows = by_id.select(group.alias("group"), "doc", "text")

    most = CROWDED

    def grams(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return _send(key[0], *_grams(_group_stretches(_raw_texts(rows)[1], length)), bits, 1)

    def stretches(key: tuple, rows: pd.DataFrame, masks: pd.DataFrame) -> pd.DataFrame:
        parts = _suspects(_group_stretches(_raw_texts(rows)[1], length), masks, bits)
        return _send(key[0], *_wholes(parts, length), bits, 2)

    def texts(key: tuple, rows: pd.DataFrame, masks: pd.DataFrame) -> pd.DataFrame:
        raw = _raw_texts(rows)[1]
        parts = _suspects(_group_stretches(raw, length), masks, bits)
        return _send_texts(key[0], raw, _texts(parts, masks, bits, length), bits, length)

    def cut(key: tuple, rows: pd.DataFrame, masks: pd.DataFrame) -> pd.DataFrame:
        ids, raw = _raw_texts(rows)
        parts = _suspects(_group_stretches(raw, length), masks, bits)
        start, doc = _repeated_windows(_texts(parts, masks, bits, length), masks, bits)
        edges = np.searchsorted(doc, np.arange(len(raw) + 1))
        out = []
        for i, data in enumerate(raw):
            mine = start[edges[i] : edges[i + 1]]
            spans = _covered(mine, length) if len(mine) else np.zeros((0, 2), np.int64)
            keep = np.concatenate([[0], spans.ravel(), [len(data)]]).reshape(-1, 2)
            out.append((ids[i], len(data), [{"start": a, "end": b} for a, b in spans.tolist()],
                        b"".join(data[a:b] for a, b in keep)))
        return pd.DataFrame(out, columns=["doc", "n_bytes", "removed", "kept"])

    def settle(sent: DataFrame, answer: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
        return sent.groupBy("bucket").applyInPandas(answer, _MASK).repartition("group")

    # The three later passes read the same shuffled documents and answers as the first.
    by_group = rows.groupBy("group")
    masks = settle(by_group.applyInPandas(grams, _HASHES), lambda sent: _settle(sent, 1, most))
    more = by_group.cogroup(masks.groupBy("group")).applyInPandas(stretches, _HASHES)
    masks = masks.unionByName(settle(more, lambda sent: _settle(sent, 2)))
    more = by_group.cogroup(masks.groupBy("group")).applyInPandas(texts, _TEXTS)
    masks = masks.unionByName(settle(more, lambda sent: _compare_texts(sent, length)))
    return by_group.cogroup(masks.groupBy("group")).applyInPandas(cut, RESULT)


def as_text(kept: F.Column, removed: F.Column) -> F.Column:
    """``kept`` as a string; characters that a cut split are dropped."""
    text = kept.cast("string")
    return F.when(F.size(removed) == 0, text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
