"""Vector search, word splits and URL rules against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import exact_search, jobs, nearest, urls, vectors
from shoplens.llm.lattice import split_words


@pytest.fixture(scope="module")
def table(spark):
    """Clustered random vectors, many equal ones, and odd rows."""
    random_state = np.random.default_rng(4)
    points = random_state.normal(size=(1500, 8)) + random_state.normal(size=(12, 8))[random_state.integers(12, size=1500)] * 2
    points[300:800] = points[299]
    rows = [(i, [float(np.float32(x)) for x in p]) for i, p in enumerate(points)]
    rows += [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5003, [0.0] * 8), (5004, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def best(rows, step, k):
    ids = np.array([r["id"] for r in rows])
    points = np.array([r["vector"] for r in rows], float)
    out = {}
    for i in np.flatnonzero(ids % step == 0):
        scores = (points * points[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        out[ids[i]] = [(ids[j], scores[j]) for j in order]
    return out


def by_query(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_largest_products_are_exact(table):
    rows = vectors.usable_vectors(table, "embedding", "vec_id")
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    got = by_query(exact_search.largest_products(rows.where("id % 20 = 0"), rows, 7))
    assert got == best(rows.collect(), 20, 7)


def test_cutoffs_from_a_share_of_the_rows_keep_results_exact(table, monkeypatch):
    rows = vectors.usable_vectors(table, "embedding", "vec_id")
    rows = rows.select("id", F.transform("vector", lambda x: F.floor(x.cast("double") * 64)).alias("vector")).cache()
    first = exact_search.first_rows
    assert 200 < first(rows, 60).count() < 400 and first(rows).count() == rows.count()
    monkeypatch.setattr(exact_search, "first_rows", lambda table: first(table, 60))
    assert by_query(exact_search.largest_products(rows.where("id % 20 = 0"), rows, 7)) == best(rows.collect(), 20, 7)
    monkeypatch.setattr(exact_search, "first_rows", lambda table: table.where("id < 3"))
    assert by_query(exact_search.largest_products(rows.where("id % 20 = 0"), rows, 7)) == best(rows.collect(), 20, 7)


def test_tree_search_finds_the_nearest(table):
    rows = vectors.usable_vectors(table, "embedding", "vec_id", zero=False)
    assert rows.count() == 1500
    got, want = by_query(nearest.nearest_neighbours(rows.where("id % 20 = 0"), rows, 5)), best(rows.collect(), 20, 5)
    hits = sum(len(set(got[q]) & set(want[q])) for q in want)
    assert got.keys() == want.keys() and hits >= 0.9 * 5 * len(want)


def test_few_candidates_are_all_returned(table):
    rows = vectors.usable_vectors(table.where("vec_id < 4"), "embedding", "vec_id")
    assert by_query(nearest.nearest_neighbours(rows, rows, 5)) == best(rows.collect(), 1, 5)


def test_word_splits_have_the_highest_score(spark):
    pick = random.Random(3)
    pieces = {"".join(pick.choice("abc") for _ in range(pick.randint(1, 4))): -9 * pick.random() for _ in range(60)}
    words = {"".join(pick.choice("abcd") for _ in range(pick.randint(1, 14))) for _ in range(200)}

    def top(word):
        scores = [0.0]
        for end in range(1, len(word) + 1):
            scores.append(max(
                scores[a] + pieces.get(word[a:end], -10.0 if a == end - 1 else -np.inf) for a in range(max(0, end - 4), end)
            ))
        return scores[-1]

    got = split_words(
        spark.createDataFrame([(w,) for w in words] * 2 + [("",), (None,)], "word string"),
        spark.createDataFrame(list(pieces.items()), "piece string, score double"), 4, F.when(F.length("piece") == 1, -10.0),
    ).collect()
    assert {r["word"] for r in got} == words and len(got) == len(words)
    for r in got:
        assert "".join(r["pieces"]) == r["word"]
        assert abs(sum(pieces.get(p, -10.0) for p in r["pieces"]) - top(r["word"])) < 1e-9


def test_urls_follow_the_longest_rule_or_their_words(spark):
    pages = [
        (1, "https://Shop.EXAMPLE.org/en/17?x=/es/", "example.org/en/1", "block"),
        (2, "http://example.org/about#top", "org/", "allow"),
        (3, "http://notexample.org/es/1", "org/", "allow"),
        (4, "http://a.com/de/x", "com/de/", "block"),
        (5, "http://a.com", None, "allow"),
        (6, "http://cheapcasino.net/en/1", None, "block"),
        (7, None, None, "allow"),
        (8, "example.org/es/", None, "allow"),
    ] + [(100 + i, f"http://cheapshop{i}.net/en/{i}", None, "allow") for i in range(30)]
    pages += [(200 + i, f"http://casinoshop{i}.net/en/{i}", None, "block") for i in range(10)]
    table = spark.createDataFrame([p[:2] for p in pages], "page_id long, url string")
    texts = spark.createDataFrame([("cheap shop and more",)] * 20, "text string")
    got = {r["page_id"]: r for r in urls.judge_urls(table, texts).collect()}
    assert {i: (r["rule"], r["verdict"]) for i, r in got.items()} == {p[0]: (p[2], p[3]) for p in pages}
    assert (got[1]["host"], got[1]["path"]) == ("shop.example.org", "/en/17")
    assert (got[7]["host"], got[8]["path"]) == ("", "")


def test_sites_are_known_by_words_that_unwanted_ones_share(spark):
    """Made-up hosts: "jackpot" and "win" are on no list, but stand beside "bets" and "casino"; "shop" stands everywhere."""
    hosts = ["jackpot-bets.net", "win-jackpot-casino.net", "win-bets.net"] * 6 + ["green-shop.net", "garden-shop.net", "news.net"] * 30
    hosts += ["win-jackpot.net", "win-shop.net", "free-bets.net", "casino-shop.net"]
    table = spark.createDataFrame([(i, f"https://{h}/en/{i}") for i, h in enumerate(hosts)], "page_id long, url string")
    texts = spark.createDataFrame([("jackpot bets win casino green garden shop news free",)] * 20, "text string")
    found = {r["host"]: r["verdict"] for r in urls.judge_urls(table, texts).collect()}
    blocked = {h for h, verdict in found.items() if verdict == "block"}
    assert {"win-jackpot.net", "free-bets.net", "jackpot-bets.net"} <= blocked
    assert not blocked & {"green-shop.net", "garden-shop.net", "news.net"}
    assert urls.judge_urls(table.where("false"), texts).count() == 0


def test_names_are_split_by_the_words_of_whole_pages(spark, tmp_path):
    # Made-up pages: the words of the host stand in the body only, those of the script are not text.
    body = "<title>Home</title><script>var gre, engar, den;</script><p class='x'>green garden, caf&eacute;</p><!-- gre -->"
    table = spark.createDataFrame([(1, "https://greengarden.net/a", body), (2, None, None)], "page_id long, url string, html string")
    text = [r[0] for r in table.select(urls.visible_text(table["html"])).collect()]
    assert text[0].split() == ["Home", "green", "garden,", "caf\u00e9"] and text[1] is None
    table.write.parquet(str(tmp_path / "pages.parquet"))
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(urls, "judge_urls", lambda pages, texts: seen.append(texts))
        jobs.judge_pages(spark, str(tmp_path))
    split = urls.host_words(spark.createDataFrame([("greengarden.net",)], "host string"), urls.word_scores(seen[0]))
    assert sorted(split.first()["words"]) == ["garden", "green", "net"]


def test_every_query_gets_k_rows_from_uneven_clusters(spark):
    """Small, far apart clusters of made-up points, most with fewer rows than a query asks for."""
    random_state = np.random.default_rng(6)
    centres = random_state.normal(size=(30, 6)) * 20
    for count in (60, 400):
        owner = np.minimum(random_state.geometric(0.15, size=count), 29)
        points = centres[owner] + random_state.normal(size=(count, 6))
        rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
        found = nearest.nearest_neighbours(rows, rows, 20)
        assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20}
        assert found.select("query_id").distinct().count() == count
