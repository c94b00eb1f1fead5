"""Which web pages to take, judged by their URL.

Rules on hosts and paths come first. Where none fits, a multinomial naive Bayes
model judges the words of the URL; it begins with a few words that mark unwanted sites and learns
others from the sites that have them. Names such as ``cheapcasino`` are first
split into words by the most probable sequence of single words.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.lattice import split_words

RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
# Words that mark a site as unwanted; pages of hosts with one of them are the model's examples of what to block.
UNWANTED_WORDS = (
    "ads", "adult", "bet", "casino", "gambling", "pills", "poker", "porn", "sex", "spam", "track", "xxx",
)
LONGEST_WORD = 20
# Comments, scripts and styles with all they hold, and single tags; what is never closed runs to the end.
_MARKUP = re.compile(r"(?is)<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def visible_text(pages: Column) -> Column:
    """The title and text of HTML pages, without markup, scripts and styles."""

    def strip(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: html.unescape(_MARKUP.sub(" ", t)), na_action="ignore")

    return F.pandas_udf(strip, "string")(pages)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str] = RULES) -> Column:
    """The longest rule that fits, or null. A rule fits its host and all subdomains, and paths that start with its path."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def word_scores(texts: DataFrame, sure: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """``piece, score``: log probability of each lower-case word in the column ``text``.

    The words of ``sure`` count as at least one in 100,000, so names that hold them are split there.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("piece")).where(
        F.length("piece").between(2, LONGEST_WORD)
    )
    counts = words.groupBy("piece").count()
    total = counts.agg(F.sum("count").alias("total"))
    scores = counts.join(F.broadcast(total), F.lit(True)).select(
        "piece", F.log(F.col("count") / F.col("total")).alias("score")
    )
    added = texts.sparkSession.createDataFrame([(w, math.log(1e-5)) for w in sure], "piece string, score double")
    return scores.unionByName(added).groupBy("piece").agg(F.max("score").alias("score"))


def host_words(hosts: DataFrame, scores: DataFrame) -> DataFrame:
    """``host, words`` for each distinct ``host``: its names, split into the most probable words.

    An unknown word of n letters is taken to be as rare as one in ten million
    times ten to the power of n, so known words are preferred and unknown names
    stay whole.
    """
    names = hosts.select("host").distinct().select(
        "host", F.explode(F.split("host", r"[^\p{L}]+")).alias("word")
    ).where("word <> ''")
    unknown = -(F.length("piece") + 7) * F.log(F.lit(10.0))
    split = split_words(names, scores, LONGEST_WORD, unknown)
    return names.join(split, "word").groupBy("host").agg(F.flatten(F.collect_list("pieces")).alias("words"))


def is_unwanted(words: Column, unwanted: tuple[str, ...] = UNWANTED_WORDS) -> Column:
    """Whether an array of words holds one of ``unwanted``, also as a plural or with ``-ing`` or ``-er``."""
    forms = [w + end for w in unwanted for end in ("", "s", "es", "ing", "er", "ers")]
    return F.arrays_overlap(words, F.array(*[F.lit(w) for w in forms]))


def word_odds(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``token, odds`` and ``prior``: a multinomial naive Bayes model of pages with ``words`` and a boolean ``block``.

    All pages are counted; each word counts as often as it occurs, and one is added to all counts.
    """
    block = F.col("block").cast("long")
    tokens = pages.select(block.alias("block"), F.explode("words").alias("token"))
    counts = tokens.groupBy("token").agg(F.sum("block").alias("block"), F.count("*").alias("all"))
    totals = counts.agg(
        F.sum("block").alias("block_total"), F.sum("all").alias("all_total"), F.count("*").alias("different")
    )
    share = lambda n, total: (n + 1) / (total + F.col("different"))
    odds = counts.join(F.broadcast(totals), F.lit(True)).select(
        "token",
        F.log(
            share(F.col("block"), F.col("block_total"))
            / share(F.col("all") - F.col("block"), F.col("all_total") - F.col("block_total"))
        ).alias("odds"),
    )
    return odds, pages.agg(F.log((F.sum(block) + 1) / (F.count("*") - F.sum(block) + 1)).alias("prior"))


def judge_by_words(pages: DataFrame, id_col: str, unwanted: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """``id_col, block_odds``: log odds that a page with the array column ``words`` should be blocked.

    Pages with a word of ``unwanted`` are the first examples to block, all
    others those to allow. What this first model blocks joins the examples of the second
    one, which gives the odds, so sites are also known by the words that unwanted ones share.
    """

    def judged(examples: DataFrame) -> DataFrame:
        odds, prior = word_odds(examples)
        return (
            pages.select(id_col, F.explode("words").alias("token")).join(odds, "token")
            .groupBy(id_col).agg(F.sum("odds").alias("odds"))
            .join(F.broadcast(prior), F.lit(True)).select(id_col, (F.col("odds") + F.col("prior")).alias("block_odds"))
        )

    marked = pages.withColumn("block", is_unwanted(F.col("words"), unwanted))
    first = judged(marked).where("block_odds > 0").select(id_col, F.lit(True).alias("judged"))
    return judged(marked.join(first, id_col, "left").withColumn("block", F.col("block") | F.coalesce("judged", F.lit(False))))


def judge_urls(
    pages: DataFrame, texts: DataFrame, url: str = "url", id_col: str = "page_id", rules: Mapping[str, str] = RULES
) -> DataFrame:
    """``id_col, host, path, rule, verdict, block_odds`` of every page.

    ``texts`` has the column ``text`` with running text that shows how frequent
    words are. ``verdict`` is that of the longest fitting rule, else ``block``
    if ``block_odds`` is above 0, else ``allow``. A null URL or one without
    ``://`` has no host, path or words and is allowed. ``id_col`` must identify
    the rows.
    """
    parsed = pages.select(F.col(id_col), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    split = host_words(parsed, word_scores(texts))
    # Numbers in paths are page numbers and dates; only that there is one tells anything.
    in_path = F.filter(F.split(F.regexp_replace(F.lower("path"), r"\p{N}+", " # "), r"[^\p{L}#]+"), lambda w: w != "")
    words = parsed.join(split, "host", "left").select(
        id_col, F.concat(F.coalesce("words", F.array().cast("array<string>")), in_path).alias("words")
    ).checkpoint()
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    verdict = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")),
        F.when(F.col("block_odds") > 0, "block").otherwise("allow"),
    )
    return (
        parsed.withColumn("rule", rule).join(judge_by_words(words, id_col), id_col, "left")
        .select(id_col, "host", "path", "rule", verdict.alias("verdict"), "block_odds")
    )
