"""Which licences a text names or holds, found with ordered signatures.

A text is reduced to its lower-case words. Only signatures whose keyword is
among them are tried. A find that lies within another one of the same or a
surer level gives way: "GNU General Public License, version 3" is the GPL 3.0,
not also the GPL in general. Everything runs as built-in expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.license_signatures import Signature, signatures

# What lies between two words: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Phrases that are always reported, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# How sure the finds of each level are.
SURENESS = {1: 1.0, 2: 0.9, 3: 0.6, 4: 0.3}
_RULES = "array<struct<place:int,level:int,label:string,keyword:string,pattern:string,always:boolean>>"
_START, _END = "\x01", "\x02"


def plain_words(text: Column) -> Column:
    """The lower-case words of a text, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def _literal(rules: list[Signature], phrases: dict[str, str]) -> Column:
    """The signatures as one array; a phrase is a signature of the third level that is always reported."""
    always = [Signature(3, label, phrase.split(" ")[0], phrase) for phrase, label in phrases.items()]
    rows = [
        {
            "place": place, "level": rule.level, "label": rule.label, "keyword": rule.keyword,
            "pattern": f"(?<= )(?:{rule.pattern})(?= )", "always": place < len(always),
        }
        for place, rule in enumerate(always + rules)
    ]
    return F.from_json(F.lit(json.dumps(rows)), _RULES)


def _spans(words: Column, pattern: Column) -> Column:
    """``start, end`` of every match in padded ``words``, counted in words from 0."""
    marked = F.split(F.regexp_replace(words, pattern, F.lit(f"{_START}$0{_END}")), " ")
    places = F.transform(marked, lambda w, i: F.struct(w.alias("word"), i.alias("i")))
    starts = F.transform(F.filter(places, lambda p: p["word"].startswith(_START)), lambda p: p["i"] - 1)
    ends = F.transform(F.filter(places, lambda p: p["word"].endswith(_END)), lambda p: p["i"])
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def find_licenses(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id",
    rules: list[Signature] | None = None, phrases: dict[str, str] | None = None,
) -> DataFrame:
    """``doc, n_words, start, end, level, label, always, place``: every find of every signature, overlapping ones too.

    A text without finds has one row with nulls.
    """
    rules = signatures() if rules is None else rules
    phrases = PHRASES if phrases is None else phrases
    keywords = sorted({rule.keyword for rule in rules} | {phrase.split(" ")[0] for phrase in phrases})
    read = docs.select(F.col(id_col).alias("doc"), plain_words(F.col(text)).alias("words"))
    read = read.withColumn("list", F.split("words", " "))
    present = F.array_intersect("list", F.array(*map(F.lit, keywords)))
    read = read.select(
        "doc", "words", F.when(F.col("words") == "", 0).otherwise(F.size("list")).cast("long").alias("n_words"),
        present.alias("present"),
    )
    padded = F.concat(F.lit(" "), F.col("words"), F.lit(" "))
    tried = F.filter(
        _literal(rules, phrases), lambda r: F.array_contains("present", r["keyword"]) & F.rlike(padded, r["pattern"])
    )
    finds = F.flatten(
        F.transform(
            tried,
            lambda r: F.transform(
                _spans(padded, r["pattern"]),
                lambda s: F.struct(
                    s["start"].alias("start"), s["end"].alias("end"), r["level"].alias("level"), r["label"].alias("label"),
                    r["always"].alias("always"), r["place"].alias("place"),
                ),
            ),
        )
    )
    found = F.when(F.size("present") > 0, finds)
    return read.select("doc", "n_words", F.explode_outer(found).alias("f")).select("doc", "n_words", "f.*")


def outermost(finds: DataFrame) -> DataFrame:
    """``finds`` with ``stays``: false for one within another of the same or a surer level; of equals, the first signature stays."""
    earlier = (
        Window.partitionBy("doc").orderBy("start", F.desc("end"), "level", "place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    reach = None
    for level in SURENESS:
        # The furthest end of the finds before this one that are at least as sure as this level.
        furthest = F.max(F.when(F.col("level") <= level, F.col("end"))).over(earlier)
        reach = F.when(F.col("level") == level, furthest) if reach is None else reach.when(F.col("level") == level, furthest)
    return finds.withColumn("reach", reach).select(
        *finds.columns, (F.col("start").isNotNull() & (F.coalesce("reach", F.lit(-1)) < F.col("end"))).alias("stays")
    )


def scan_licenses(
    docs: DataFrame, text: str = "text", id_col: str = "doc_id",
    rules: list[Signature] | None = None, phrases: dict[str, str] | None = None,
) -> DataFrame:
    """The licences in each text: one row per ``id_col``.

    ``n_words``, ``n_base`` (places of the ``phrases``), ``first_word`` and ``last_word``
    (where the first and last of them start, else null), ``base_labels`` (their
    labels), ``labels`` (those and the labels of all other finds that stay) and
    ``score``, how sure the surest find is (0 without any).

    Labels are distinct, sorted and joined by commas. Null and empty texts have
    no words. Rows with equal ids count as copies of one text; if the texts
    differ, their finds are united. Other columns are ignored.
    """
    finds = outermost(find_licenses(docs, text, id_col, rules, phrases))
    base, label = F.col("always"), F.col("label")

    def joined(*sets: Column) -> Column:
        return F.array_join(F.sort_array(F.array_union(*sets) if len(sets) > 1 else sets[0]), ",")

    of_phrases, others = F.collect_set(F.when(base, label)), F.collect_set(F.when(F.col("stays"), label))
    sure = F.lit(0.0)
    for level, value in SURENESS.items():
        sure = F.when(F.col("level") == level, value).otherwise(sure)
    start = F.when(base, F.col("start")).cast("long")
    return finds.groupBy(F.col("doc").alias(id_col)).agg(
        F.max("n_words").alias("n_words"), F.size(F.collect_set(start)).cast("long").alias("n_base"),
        F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(of_phrases).alias("base_labels"), joined(of_phrases, others).alias("labels"), F.max(sure).alias("score"),
    )
