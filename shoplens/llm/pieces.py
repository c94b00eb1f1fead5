"""SentencePiece token ids of texts, and texts from token ids.

A text is cut into words, and each word gets the split into pieces with the
highest total score. The splits of the most frequent words are found on a
relational lattice over all documents and sent to the tasks; words that are not
among them go through the same recurrence where they occur, many at a time.
Tasks keep words and tokens in Arrow columns, since most texts have hundreds of each.
"""

from __future__ import annotations

import math
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.lattice import split_words
from shoplens.llm.piece_tree import PieceTree

SPACE = "▁"
# Stands for a SPACE sign in the text itself; text from Spark has no lone surrogates.
_LITERAL_SPACE_SIGN = "\udc81"
FREQUENT_WORDS = 100_000
LONGEST_SHARED_WORD = 64
_ROWS_AT_ONCE = 1000
_TOKENS = pa.list_(pa.int32())
# Longer parts of words are split one by one: few are, and the others would wait for them.
_SHORT_PART = 32
_LETTERS = r"[^\W\d_]"
_MIXED = re.compile(rf"{_LETTERS}(?!{_LETTERS}).|[^{SPACE}](?<!{_LETTERS}){_LETTERS}", re.S)


@dataclass
class PieceTable:
    """The pieces of a model: their ids and scores, the ids of single bytes, and what each id stands for."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    contents: list[bytes]

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.ids), default=1)

    @cached_property
    def prefixes(self) -> frozenset[str]:
        """What longer pieces begin with."""
        return frozenset(piece[:n] for piece in self.ids for n in range(1, len(piece)))

    @cached_property
    def unknown_score(self) -> float:
        return min(self.scores.values(), default=0.0) - 10

    @cached_property
    def tree(self) -> PieceTree:
        return PieceTree(self.ids, self.scores, self.unknown_score)

    def token_ids(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character that is no piece becomes its UTF-8 bytes, or the unknown id if there are none."""
        out: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.byte_ids:
                char = SPACE if piece == _LITERAL_SPACE_SIGN else " " if piece == SPACE else piece
                out += [self.byte_ids[b] for b in char.encode("utf-8", "surrogatepass")]
            else:
                out.append(self.unknown_id)
        return out

    def split(self, word: str) -> list[str]:
        """The split of one word with the highest total score."""
        size, scores, prefixes, unknown = len(word), self.scores, self.prefixes, self.unknown_score
        best, start = [0.0] + [-math.inf] * size, [0] * (size + 1)
        for begin in range(size):
            reached = best[begin]
            for end in range(begin + 1, size + 1):
                piece = word[begin:end]
                score = scores.get(piece)
                if score is None and end == begin + 1:
                    score = unknown
                if score is not None and reached + score > best[end]:
                    best[end], start[end] = reached + score, begin
                if piece not in prefixes:
                    break
        out, end = [], len(word)
        while end:
            out.append(word[start[end] : end])
            end = start[end]
        return out[::-1]

    def encode_all(self, words: list[str]) -> dict[str, list[int]]:
        """Token ids of each of many distinct words."""
        return dict(zip(words, self.encode(words).to_pylist()))

    def encode(self, words: list[str]) -> pa.ListArray:
        """Token ids of each word."""
        short = np.fromiter(map(len, words), np.int64, len(words)) <= _SHORT_PART
        ids, ends = self.tree.split_flat([w for w, fits in zip(words, short) if fits])
        # Words with characters that are no pieces are split again, since these characters need bytes.
        whole = np.ones(len(ends) - 1, bool)
        whole[np.searchsorted(ends, np.flatnonzero(ids < 0), side="right") - 1] = False
        short[short] = whole
        others = [self.token_ids(self.split(words[i])) for i in np.flatnonzero(~short)]
        place = np.empty(len(words), np.int64)
        place[short] = np.flatnonzero(whole)
        place[~short] = len(whole) + np.arange(len(others))
        return pa.concat_arrays([pa.ListArray.from_arrays(ends, ids), pa.array(others, _TOKENS)]).take(pa.array(place))


def read_pieces(model_file: str) -> PieceTable:
    """The piece table of a SentencePiece model file.

    Unigram models have log probabilities as scores. Models made by merging
    pairs have ranks instead; a piece of rank r then counts as having a
    probability in proportion to 1/r. Pieces that mix letters with other signs
    are not used.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = len(model)
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [
        i for i in range(size)
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        and not _MIXED.search(names[i])
    ]
    scores = {names[i]: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        scores = {p: -math.log(2 + min(-s, size)) for p, s in scores.items()}
    contents = [
        bytes([int(names[i][3:5], 16)]) if model.is_byte(i)
        else b"" if model.is_control(i) or model.is_unknown(i) else names[i].replace(SPACE, " ").encode()
        for i in range(size)
    ]
    byte_ids = sorted((i for i in range(size) if model.is_byte(i)), key=lambda i: contents[i])
    return PieceTable({names[i]: i for i in plain}, scores, byte_ids, max(model.unk_id(), 0), contents)


def frequent_splits(docs: DataFrame, text: str, table: PieceTable, words: int = FREQUENT_WORDS) -> dict[str, list[int]]:
    """Token ids of the ``words`` most frequent words of all texts, split on the relational lattice."""
    found = docs.select(F.explode(F.split(text, " ")).alias("word"))
    short = found.where((F.length("word") <= LONGEST_SHARED_WORD) & ~F.contains("word", F.lit(SPACE)))
    frequent = short.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    pieces = docs.sparkSession.createDataFrame(pd.DataFrame(table.scores.items(), columns=["piece", "score"]))
    unknown = F.when(F.length("piece") == 1, table.unknown_score)
    marked = frequent.select(F.concat(F.lit(SPACE), "word").alias("word"))
    split = split_words(marked, pieces, table.longest, unknown)
    return {row["word"][1:]: table.token_ids(row["pieces"]) for row in split.collect()}


@cache
def _is_letter() -> np.ndarray:
    """Whether each character, by its number, is a letter."""
    found = np.zeros(sys.maxunicode + 1, bool)
    for run in re.finditer(f"{_LETTERS}+", "".join(map(chr, range(len(found))))):
        found[run.start() : run.end()] = True
    return found


def cut_words(words: pa.StringArray) -> pa.ListArray:
    """The parts of each word, which has no spaces: runs of letters and runs of other signs.

    No piece mixes the two, so parts can be split on their own. The first part
    begins with the space before the word.
    """
    spaced = pc.binary_join_element_wise("", words, " ")
    _, ends, data = spaced.buffers()
    ends = np.frombuffer(ends, np.int32)[: len(words) + 1]
    chars = np.frombuffer(str(memoryview(data)[: ends[-1]], "utf-8").encode("utf-32-le"), np.uint32)
    space, letter = chars == ord(" "), _is_letter()[chars]
    begins = space.copy()
    begins[1:] |= (letter[1:] != letter[:-1]) & ~space[:-1]
    size = 1 + (chars > 0x7F).astype(np.int32) + (chars > 0x7FF) + (chars > 0xFFFF)  # in UTF-8
    starts = np.append((np.cumsum(size, dtype=np.int32) - size)[begins], ends[-1])
    parts = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends), pa.int32()), parts)


def _join_lists(outer: pa.ListArray, inner: pa.ListArray, missing: pa.Array | None = None) -> pa.ListArray:
    """One list for each of ``outer``, whose values stand for the lists of ``inner``."""
    return pa.ListArray.from_arrays(inner.offsets.take(outer.offsets), inner.values, mask=missing)


def _encode_words(words: pa.StringArray, table: PieceTable) -> pa.ListArray:
    """Token ids of each word."""
    cut = cut_words(words)
    parts = cut.values.dictionary_encode()
    marked = pc.replace_substring(parts.dictionary, " ", SPACE).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(pc.match_substring(parts.dictionary, SPACE)):
        marked[i] = parts.dictionary[i].as_py().replace(SPACE, _LITERAL_SPACE_SIGN).replace(" ", SPACE)
    return _join_lists(cut, table.encode(marked.tolist()).take(parts.indices))


def encode_texts(docs: DataFrame, table: PieceTable, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, tokens`` of every row: the token ids of the whole text.

    A null text has null tokens, an empty one the lone space that every text
    begins with. Repeated rows are encoded one by one.
    """
    splits = frequent_splits(docs, text, table)
    shared = docs.sparkSession.sparkContext.broadcast(
        (pa.array(list(splits), pa.string()), pa.array(list(splits.values()), _TOKENS))
    )
    kind = docs.schema[id_col].dataType.simpleString()

    table.tree  # made once here, not in every task

    def tokens(texts: pa.StringArray) -> pa.ListArray:
        frequent, frequent_tokens = shared.value
        words = pc.split_pattern(texts.fill_null(""), " ")
        distinct = words.values.dictionary_encode()
        place = pc.index_in(distinct.dictionary, value_set=frequent)
        rare = place.is_null()
        known = pa.concat_arrays([frequent_tokens, _encode_words(distinct.dictionary.filter(rare), table)])
        place = pc.replace_with_mask(place, rare, pa.array(range(len(frequent), len(known)), pa.int32()))
        return _join_lists(words, known.take(place.take(distinct.indices)), texts.is_null())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                ids, texts = batch.slice(start, _ROWS_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([ids, tokens(texts)], [id_col, "tokens"])

    rows = docs.select(F.col(id_col), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, tokens array<int>")


def decode_tokens(encoded: DataFrame, table: PieceTable, id_col: str = "doc_id") -> DataFrame:
    """``encoded(id_col, tokens)`` with the column ``text``: what the tokens stand for.

    This gives back exactly what was encoded if the model has byte pieces.
    Bytes that form no character become U+FFFD. Null tokens give a null text.
    """
    kind = encoded.schema[id_col].dataType.simpleString()
    contents = pa.array(table.contents, pa.binary())

    def restore(tokens: pa.ListArray) -> pa.Array:
        ends = pc.subtract(tokens.offsets, tokens.offsets[0])
        spelled = pa.ListArray.from_arrays(ends, contents.take(tokens.flatten()), mask=tokens.is_null())
        texts = pc.binary_replace_slice(pc.binary_join(spelled, b""), 0, 1, b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                ids, tokens = batch.slice(start, _ROWS_AT_ONCE).columns
                yield pa.RecordBatch.from_arrays([ids, tokens, restore(tokens)], [id_col, "tokens", "text"])

    return encoded.select(id_col, "tokens").mapInArrow(decode, f"`{id_col}` {kind}, tokens array<int>, text string")


def default_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
