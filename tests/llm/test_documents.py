"""Operators on documents, against brute force on small made-up texts."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs, languages, lines, near_duplicates, packing, passages, pieces, toxicity
from shoplens.llm.components import connected_components
from shoplens.llm.piece_tree import PieceTree
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, doc string, line string"


def made_up_texts(seed=1, count=60):
    """Random words, with copies, changed copies, shared passages, null and empty texts."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 8))) for _ in range(400)]
    passage = " ".join(pick.choice(words) for _ in range(25))
    texts = [None, "", "one", "one two", " \n ", "ab " * 60]
    while len(texts) < count:
        kind = pick.random()
        if kind < 0.15:
            texts.append(pick.choice(texts))
        elif kind < 0.3 and texts[-1]:
            body = texts[-1].split(" ")
            body[pick.randrange(len(body))] = "changed"
            texts.append(" ".join(body))
        else:
            body = [pick.choice(words) for _ in range(pick.randint(1, 150))]
            if kind > 0.8:
                body.insert(pick.randrange(len(body)), passage)
            texts.append(" ".join(body))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i, t, "xx", f"s{i % 7}", len(t or ""), "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS)


def repeated_bytes(texts, length):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        grams = [data[i : i + length] for i in range(len(data) - length + 1)]
        covered = {j for i, g in enumerate(grams) if g in seen for j in range(i, i + length)}
        seen.update(grams)
        out.append((len(data), bytes(b for i, b in enumerate(data) if i not in covered)))
    return out


def test_document_groups_are_bounded_in_bytes(spark):
    """Made-up sizes: a run of long documents, an id that stands twice, and texts without bytes."""
    sizes = {i: 5000 if 300 <= i < 330 else i % 7 * 10 for i in range(1000)}
    rows = [(i * i, "x" * n) for i, n in sizes.items()] + [(4, "x" * 20), (9, None)]
    table = spark.createDataFrame(rows, "doc long, text string").repartition(5)
    starts = passages.group_starts(table, 6000).tolist()
    assert starts[0] == 0 and starts == sorted(set(starts)) and len(starts) >= 25
    for start, end in zip(starts, starts[1:] + [10**6]):
        held = [n for i, n in sizes.items() if start <= i * i < end]
        assert held and sum(held[:-1]) <= 6000


@pytest.mark.parametrize("group_bytes", [500, 1 << 22])
def test_repeated_passages_match_brute_force(spark, docs, monkeypatch, group_bytes):
    monkeypatch.setattr(passages, "GROUP_BYTES", group_bytes)
    got = {r["doc"]: (r["n_bytes"], bytes(r["kept"])) for r in passages.remove_repeated_passages(docs).collect()}
    want = repeated_bytes(made_up_texts(), 50)
    assert got == {3 * i: w for i, w in enumerate(want)}


def test_a_common_phrase_in_different_texts_does_not_fill_one_bucket(spark, monkeypatch):
    # Made-up texts: all hold the same 40 bytes between others; every tenth repeats the surroundings of the one before.
    pick = random.Random(3)
    phrase, texts = "Licensed under the terms of this notice ", []
    for i in range(400):
        texts.append(texts[-1] if i % 10 == 9 else f"{pick.random()} {pick.random()} {phrase}{pick.random()} {pick.random()}")
    texts = [t + f" {i}" for i, t in enumerate(texts)]
    compare = passages._compare_texts

    def compare_few(rows, length):
        assert sum(map(len, rows["texts"])) < 15_000, "too much text in one bucket"
        return compare(rows, length)

    monkeypatch.setattr(passages, "_compare_texts", compare_few)
    monkeypatch.setattr(passages, "GROUP_BYTES", 5000)
    monkeypatch.setattr(passages, "BUCKET_ENTRIES", 50)
    monkeypatch.setattr(passages, "CROWDED", 100, raising=False)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc"]: (r["n_bytes"], bytes(r["kept"])) for r in passages.remove_repeated_passages(table).collect()}
    assert got == dict(enumerate(repeated_bytes(texts, 50)))


def test_near_duplicate_classes_match_brute_force(docs):
    texts = made_up_texts()

    def shingles(text):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    root = list(range(len(texts)))
    for b, text in enumerate(texts):
        for a in range(b):
            if text is None or texts[a] is None:
                continue
            x, y = shingles(texts[a]), shingles(text)
            if texts[a] == text or (x and y and len(x & y) >= 0.8 * len(x | y)):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {3 * i: 3 * r for i, r in enumerate(root)}


def test_near_copies_are_found_among_many_texts_of_one_template(spark):
    # Made-up texts: all share 300 words; copies 2k and 2k + 1 also share 20 of their other 40.
    template = [f"t{i}" for i in range(300)]
    texts = [
        " ".join(template + [f"p{i // 2}x{j}" for j in range(20)] + [f"d{i}x{j}" for j in range(20)]) for i in range(400)
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == {i: i - i % 2 for i in range(400)}


def test_near_copies_may_differ_in_punctuation_of_any_script(spark):
    # Made-up texts: the second of each pair has other quotes, dashes and spaces, or one other character.
    words = [f"w{i}" for i in range(40)]
    chinese = "".join(chr(0x4E00 + 37 * i) for i in range(120))
    texts = [
        " ".join(f'"{w}" -' for w in words), "\u00a0".join(f"\u201c{w[0]}\u00ad{w[1:]}\u201d \u2014" for w in words),
        chinese, chinese[:60] + "\u3002" + chinese[61:],
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2}


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    import numpy as np

    from shoplens.llm.hashing import mix

    element = mix(np.arange(300, dtype=np.uint64))
    weight = np.concatenate([np.full(200, 1.0), np.full(200, 2.5)])
    both = np.concatenate([element[:200], element[100:300]])
    owner = np.repeat([0, 1], 200)
    signature, known = near_duplicates.signatures(both, weight, owner, 3, 4000)
    similarity = 100 / (100 + 100 * 2.5 + 100 * 2.5)  # 100 shared elements weigh 1 in one set and 2.5 in the other
    assert list(known) == [True, True, False]
    assert abs((signature[0] == signature[1]).mean() - similarity) < 0.03


def test_connected_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 31)} | {i: 100 for i in range(101, 140)}


def test_shared_lines_go_but_for_their_first_place(spark):
    rows = [(i, f"own {i}\n  All rights reserved. \n\nfew {i % 3}", f"site{i % 12}", "kept") for i in range(36)]
    rows += [(98, None, "site1", "kept"), (99, "", None, "kept")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, drop string")
    got = {r["doc_id"]: (r["text"], r["removed_lines"], r["drop"]) for r in lines.remove_shared_lines(table).collect()}
    # Each "few" line stands on the four sites that share its remainder by three.
    assert got[0] == (rows[0][1], 0, "kept")
    assert got[5] == ("own 5\n\nfew 2", 1, "kept")
    assert got[98] == (None, 0, "kept") and got[99] == ("", 0, "kept")
    assert {r[0] for r in lines.remove_shared_lines(table, min_sites=4).where("removed_lines = 2").collect()} == set(range(3, 36))


def test_languages_are_recognised_on_held_out_texts(spark):
    table = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.identify_languages(table.where(held_out), languages.learn_prototypes(table.where(~held_out)))
    joined = found.join(table, "doc_id")
    assert joined.where("lang = lang_pred").count() >= 0.98 * joined.count()
    assert joined.where("score < 0 or score > 1 or score is null").count() == 0


def test_texts_without_letters_have_no_language(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% ."), (4, "abc")], "doc_id long, text string")
    got = {r[0]: r[1] for r in languages.identify_languages(table, {}).collect()}
    assert set(got.values()) == {languages.UNKNOWN}
    taught = languages.learn_prototypes(table.withColumn("lang", F.lit("q")))
    assert {r[0]: r[1] for r in languages.identify_languages(table, taught).collect()} == {1: "und", 2: "und", 3: "und", 4: "q"}


def test_packing_fills_bins_and_keeps_conflicts_apart(spark):
    pick = random.Random(5)
    rows = [(i, pick.randint(1, 250), f"s{pick.randrange(40)}", i // 2) for i in range(500)] + [(900, None, None, None), (901, 0, "a", 1)]
    table = spark.createDataFrame(rows, "doc_id long, size long, source string, cluster long")
    placed = packing.pack_documents(table, "size", capacity=100, rows_per_shard=200)
    assert {r[0]: r[1] for r in placed.groupBy("doc_id").agg(F.sum("size")).collect()} == {r[0]: r[1] or 0 for r in rows}
    bins = placed.where("bin_id is not null").join(table.drop("size"), "doc_id").groupBy("bin_id").agg(
        F.sum("size").alias("filled"), F.count("*").alias("n"), F.countDistinct("source").alias("sources"),
        F.countDistinct("cluster").alias("clusters"),
    )
    assert bins.where("filled > 100 or n > sources or n > clusters").count() == 0
    assert placed.where("bin_id is null").count() == 2


def test_near_copies_never_share_a_training_sequence(spark, tmp_path):
    # Made-up texts: one text with a different last word in each copy, all from different sources.
    rows = [(i, " ".join(f"w{j}" for j in range(60)) + f" end{i}", f"s{i}") for i in range(8)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    placed = jobs.pack_training_sequences(spark, str(tmp_path)).collect()
    assert len(placed) == len({r["bin_id"] for r in placed}) == 8


def test_packing_equals_a_plain_best_fit():
    """Every item goes to the fullest bin that takes it without a common bit, lower numbers first."""
    pick = random.Random(9)
    for _ in range(200):
        items = sorted(((pick.randint(1, 60), pick.choice([0, 1, 2, 3, 4, 8])) for _ in range(40)), reverse=True)
        bins, expected = [], []
        for size, bits in items:
            fits = [(room, number) for number, (room, held) in enumerate(bins) if room >= size and not held & bits]
            room, number = min(fits, default=(100, len(bins)))
            if number == len(bins):
                bins.append((100, 0))
            bins[number] = (room - size, bins[number][1] | bits)
            expected.append(number)
        assert packing.best_fit(*zip(*items), 100) == expected


def test_no_near_copies_share_a_sequence(spark):
    """All pairs of documents in one sequence, on the generated documents, compared by their runs of five words."""
    folder = data_dir("sf0.01")
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(folder + "/documents.parquet").collect()}
    runs = {}
    for doc, text in docs.items():
        body = re.findall(r"\w+", text.lower())
        runs[doc] = {tuple(body[i : i + 5]) for i in range(max(1, len(body) - 4))} if body else {doc}
    bins = {}
    for r in jobs.pack_training_sequences(spark, folder).collect():
        bins.setdefault(r["bin_id"], set()).add(r["doc_id"])
    together = [(a, b) for held in bins.values() for a in held for b in held if a < b]
    assert len(together) > 500
    assert not [p for p in together if len(runs[p[0]] & runs[p[1]]) >= 0.8 * len(runs[p[0]] | runs[p[1]])]


def test_best_fit_takes_the_tightest_bin_without_conflict():
    # Room left after the first two: 4 and 3. The third fits 3 best but conflicts there.
    assert packing.best_fit([6, 7, 3], [1, 2, 2], 10) == [0, 1, 0]


def test_severity_grades_on_held_out_texts(spark):
    """Words such as "bad1" are made up to stand for mild and strong insults."""
    pick = random.Random(2)

    def text(grade):
        body = [f"word{pick.randrange(99)}".translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(30)]
        return " ".join(body + ["mild"] * (grade == 1) + ["strong"] * (grade == 2))

    rows = [(i, text(i % 3), i % 3) for i in range(600)] + [(1000, None, 1), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.learn_severity(table.where("doc_id < 400"))
    got = toxicity.grade_texts(table.where("doc_id >= 400").drop("grade"), model).join(table.withColumnRenamed("grade", "wanted").drop("text"), "doc_id")
    assert got.where("wanted = grade").count() >= 195
    assert {r["severity"] for r in got.where("doc_id >= 1000").collect()} == {0.0}


def test_tokens_decode_to_the_very_text(spark):
    table = pieces.read_pieces(pieces.default_model_file())
    texts = ["", " ", "a▁b  c\n\t🙂 x", "▁", "The end.", "x" * 3000, None, "²³a1 é　"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = pieces.encode_texts(rows, table)
    assert [r["text"] for r in pieces.decode_tokens(encoded, table).orderBy("doc_id").collect()] == texts


def test_frequent_and_other_words_get_their_best_splits(spark):
    """The texts are made up; words of more than 64 characters are never among the frequent ones."""
    table = pieces.read_pieces(pieces.default_model_file())
    draw = random.Random(8)
    signs = ["the", "Ing", "é", "ß", "½", "7", ",", "\n", "&", "漢", "\U0001f642", "▁", "\uffff"]
    words = ["".join(draw.choices(signs, k=draw.choice([1, 2, 60]))) for _ in range(400)] + ["", "long" * 30]
    texts = [None, "", *(" ".join(draw.choices(words, k=draw.randrange(9))) for _ in range(2500))]
    encoded = pieces.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), table)
    # Texts stay in Arrow columns; with a Python object for each word and token they took most of the time.
    assert "MapInPandas" not in encoded._jdf.queryExecution().toString()

    def ids(word):
        spaced = "▁" + word.replace("▁", "\udc81")
        shared = len(word) <= 64 and "▁" not in word
        parts = [spaced] if shared else re.findall(r"▁?[^\W\d_]+|▁?(?:(?![^\W\d_])[^▁])+|▁", spaced)
        return [i for part in parts for i in table.token_ids(table.split(part))]

    wanted = {word: ids(word) for word in words}
    got = {r["doc_id"]: r["tokens"] for r in encoded.collect()}
    assert got == {i: None if t is None else [n for w in t.split(" ") for n in wanted[w]] for i, t in enumerate(texts)}


def test_bytes_that_are_no_text_are_marked(spark):
    """The tokens are made up: a space, half of a character, and a letter."""
    table = pieces.read_pieces(pieces.default_model_file())
    rows = [(1, [table.byte_ids[b] for b in b" \xc3a"]), (2, [table.byte_ids[b] for b in b" \xc3\xa9"]), (3, None), (4, [])]
    decoded = pieces.decode_tokens(spark.createDataFrame(rows, "doc_id long, tokens array<int>"), table)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {1: "\ufffda", 2: "é", 3: None, 4: ""}


def test_operators_take_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert passages.remove_repeated_passages(none).count() == 0
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert lines.remove_shared_lines(none).count() == 0
    assert packing.pack_documents(none, "n_chars", cluster="lang").count() == 0
    assert languages.identify_languages(none, languages.learn_prototypes(none)).count() == 0
    assert toxicity.grade_texts(none, toxicity.learn_severity(none.withColumn("grade", F.lit(1)))).count() == 0


def test_letters_of_all_scripts_count(spark):
    """Texts of rare Chinese characters, beyond U+30000, are told from Cyrillic and Latin ones."""
    alphabets = {"zh": [chr(0x30000 + i) for i in range(4)], "ru": list("абвг"), "en": list("abcd")}
    pick = random.Random(3)
    rows = [(i, "".join(pick.choices(alphabets[lang], k=80)), lang) for i, lang in enumerate(["zh", "ru", "en"] * 20)]
    table = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string")
    found = languages.identify_languages(table, languages.learn_prototypes(table.where("doc_id < 30")))
    assert found.count() == 63
    assert {(r["doc_id"], r["lang_pred"]) for r in found.collect()} == {(i, lang) for i, _, lang in rows}


def test_blank_lines_stay_with_any_line_ends(spark):
    """Twelve sites share a notice and blank lines of all kinds; the texts are made up."""
    rows = [(i, f"text {i}\r\n\r\n\t\n \nAll rights\r\nend {i}", f"site{i}") for i in range(12)]
    kept = lines.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in kept.collect():
        notice = "All rights\r\n" if r["doc_id"] == 0 else ""
        assert r["text"] == f"text {r['doc_id']}\r\n\r\n\t\n \n{notice}end {r['doc_id']}"


def test_words_split_together_as_one_by_one():
    """The words are made up for the test, from pieces and characters that are none."""
    table = pieces.read_pieces(pieces.default_model_file())
    draw = random.Random(5)
    some = [*draw.sample(sorted(table.ids), 300), "\0", "\U0001f642", "\u0378"]
    words = list({"".join(draw.choices(some, k=draw.randint(1, 6))) for _ in range(3000)} | {"a" * n for n in range(1, 70)})
    assert table.encode_all(words) == {w: table.token_ids(table.split(w)) for w in words}
    # Two splits with the same score: the one with the longer last piece counts.
    tied = PieceTree({"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4}, {"a": -1, "b": -9, "c": -1, "ab": -2, "bc": -2}, -20)
    assert tied.split(["abc", "b", "xab"]) == [[0, 4], [1], [-1, 3]]
