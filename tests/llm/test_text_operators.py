"""Corpus operators against brute-force versions, on small invented texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination,
    language_id,
    line_dedup,
    minhash_dedup,
    mixing,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from eventide.llm.cuckoo import CuckooFilter

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [(900, None), (901, ""), (902, " \n\n"), (903, "é" * 3000), (904, "é" * 3000), (905, "a")]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    lines = [" ".join(pick.choice(["Ape", "bee", "cat", "dog", "élan", "fox", "gnu"]) + str(pick.randrange(30))
                      for _ in range(pick.choice([1, 4, 12, 40]))) for _ in range(60)]
    rows = [(k, "\n".join(pick.choices(lines, k=pick.choice([1, 2, 5])))) for k in range(120)]
    return rows + ODD


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "clash")
                                  for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long, key string")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_repeated_passages(documents, texts):
    seen, expected = {}, {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if seen.get(data[at:at + 50], doc_id) < doc_id:
                gone[at:at + 50] = b"\1" * 50
        for at in range(len(data) - 49):
            seen.setdefault(data[at:at + 50], doc_id)
        expected[doc_id] = (sum(gone), len(re.findall(b"\1+", bytes(gone))),
                            bytes(c for c, g in zip(data, gone) if not g))
    found = substring_dedup.without_repeated_passages(documents).collect()
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected


def test_common_passage_reaches_its_bucket_once_a_block(spark):
    passage = " ".join(f"word{k}" for k in range(60))
    rows = spark.createDataFrame([(8 * k, f"{k} {passage} {k}") for k in range(400)],
                                 "doc_id long, text string").coalesce(1)
    dealt = substring_dedup.deal_pieces(rows, 8).where("pieces is not null")
    assert dealt.agg(F.sum("size")).first()[0] < 400 * len(passage) / 2
    found = substring_dedup.without_repeated_passages(rows).collect()
    assert all(r["n_removed"] >= len(passage) for r in found if r["doc_id"])
    assert len(set(substring_dedup.part_of(np.arange(0, 3200, 8), 8))) == 8


def test_bucket_is_freed_of_copies_while_read(documents, monkeypatch):
    whole = substring_dedup.without_repeated_passages(documents).collect()
    pieces = [row for row in substring_dedup.deal_pieces(documents.repartition(9), 1).toArrow().to_batches()]
    found = []
    for most in (0, 10 ** 9):
        monkeypatch.setattr(substring_dedup, "REDUCE_BYTES", most)
        spans = []
        for cell in substring_dedup.cells_of(pieces, spans):
            spans.append(substring_dedup.removed_in_bucket(*(np.concatenate(c) for c in zip(*cell))))
        found.append(substring_dedup.join_spans(*(np.concatenate(c) for c in zip(*spans))))
    assert all((a == b).all() for a, b in zip(*found))
    assert (found[0][2] - found[0][1]).sum() == sum(r["n_removed"] for r in whole)


def test_common_run_does_not_gather_its_surroundings(spark):
    # The run with the smallest hash is the landmark of every string that holds it.
    pick = random.Random(7)
    runs = ["".join(pick.choices("abcdefgh", k=8)) for _ in range(20_000)]
    data = np.frombuffer("".join(runs).encode(), np.uint8)
    hashes = substring_dedup.mixed(substring_dedup.PrefixHashes(data).all_runs(8))[::8]
    common = runs[int(np.argmin(hashes))]
    rows = spark.createDataFrame([(k, common.join("".join(pick.choices("ijklmnop", k=60)) for _ in range(9)))
                                  for k in range(1500)], "doc_id long, text string")
    found = substring_dedup.common_landmarks(rows, 64)
    assert found.tolist() == [hashes.min()]
    sizes = [r[1] for r in substring_dedup.deal_pieces(rows, 64, found).where("pieces is not null")
             .groupBy("bucket").agg(F.sum("size")).collect()]
    assert max(sizes) < 2 * sum(sizes) / 64


def test_large_bucket_is_sorted_in_parts(monkeypatch):
    pick = np.random.default_rng(3)
    # Passages of 60 bytes, each in two documents between different bytes.
    passages = np.tile(pick.integers(97, 123, (60_000, 60), np.uint8), (2, 1))
    edges = pick.integers(97, 123, (2, 120_000, 10), np.uint8)
    data = np.concatenate([edges[0], passages, edges[1]], axis=1).ravel()
    ids, place, size = np.arange(120_000), np.zeros(120_000, np.int64), np.full(120_000, 80)
    tracemalloc.start()
    spans = substring_dedup.join_spans(*substring_dedup.removed_in_bucket(ids, place, size, data))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (spans[0] == ids[60_000:]).all() and (spans[1] <= 10).all() and (spans[2] >= 70).all()
    assert peak < 30 * len(data)
    monkeypatch.setattr(substring_dedup, "SORT_BYTES", 10 ** 9)
    whole = substring_dedup.join_spans(*substring_dedup.removed_in_bucket(ids, place, size, data))
    assert all((a == b).all() for a, b in zip(spans, whole))


def test_pieces_hold_every_string_once_however_text_is_sliced(texts, monkeypatch):
    parts = [(text or "").encode() for _, text in texts]
    data, at = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    strings = []
    for most in (10 ** 9, 777):
        monkeypatch.setattr(substring_dedup, "SLICE_BYTES", most)
        row, start, end, landmark, _ = substring_dedup.pieces_of(data, at, np.zeros(0, np.uint64))
        strings.append([(r, k, mark) for r, a, b, mark in zip(row, start, end, landmark) for k in range(a, b - 49)])
    assert strings[0] == strings[1]
    assert [s[:2] for s in strings[0]] == [(r, k) for r in range(len(parts)) for k in range(at[r], at[r + 1] - 49)]


def kept_lines(texts):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(UPPER)
    holders = {}
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    return {doc_id: "\n".join(line for line in (text or "").split("\n")
                              if len(key(line)) < 10 or min(holders[key(line)]) == doc_id)
            for doc_id, text in texts}


@pytest.mark.parametrize("common", [5_000, 3])
def test_repeated_lines_and_their_return(spark, documents, texts, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON_LINE", common)
    index = line_dedup.index_in_batches(documents, 3)
    found = line_dedup.without_repeats(documents, index).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == kept_lines(texts)
    left = [row for row in texts if row[0] % 3]
    gone = documents.where("doc_id % 3 = 0").select("doc_id")
    fewer = line_dedup.remove_documents(index, gone)
    found = line_dedup.without_repeats(documents.where("doc_id % 3 != 0"), fewer).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == kept_lines(left)
    again = line_dedup.add_documents(fewer, documents.where("doc_id % 3 = 0"))
    found = line_dedup.without_repeats(documents, again).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == kept_lines(texts)


def test_texts_of_very_many_lines(spark):
    lines = [f"Line number {k}" for k in range(40_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines, "only here, ok", "short", *lines])), (3, "\n".join(lines))]
    table = spark.createDataFrame([(*row, "x", 0) for row in rows],
                                  "doc_id long, text string, n_lines string, n_chars long")
    found = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.drop_repeated_lines(table).collect()}
    assert found == {1: (rows[0][1], "x", 0), 2: ("only here, ok\nshort", "x", 19)}


def test_cuckoo_filter_forgets_and_grows():
    values = [random.Random(k).getrandbits(64) for k in range(9000)]
    seen = CuckooFilter(64)
    for value in values:
        seen.add(value)
    seen = CuckooFilter.from_bytes(seen.to_bytes())
    assert all(value in seen for value in values)
    for value in values[:8000]:
        seen.remove(value)
    assert all(value in seen for value in values[8000:])
    assert sum(value in seen for value in values[:8000]) < 80


def test_cuckoo_filter_keeps_a_value_that_shares_a_mark_in_one_layer():
    seen = CuckooFilter(1)
    first, second = 6 << 48 | 1, 6 << 48
    for value in [8 << 48, 9 << 48, 10 << 48, first, second]:
        seen.add(value)
    assert len(seen.layers) == 2
    seen.remove(second)
    assert first in seen


def test_removed_line_leaves_the_mark_of_another(spark):
    places, known = CuckooFilter().layers[0].places, {}
    for line in (f"this is line {k}" for k in range(10 ** 6)):
        key = hashlib.md5(line.encode()).digest()
        mark, *both = places(line_dedup.key_hash(key))
        other = known.setdefault((mark, *sorted(both)), (key, line))
        if other[1] != line:
            break
    first, second = (line for _, line in sorted([other, (key, line)]))
    rows = spark.createDataFrame([(1, first), (2, second), (3, first)], "doc_id long, text string")
    index = line_dedup.add_documents(line_dedup.empty_index(spark, 1), rows.where("doc_id < 3"))
    index = line_dedup.remove_documents(index, rows.where("doc_id = 2").select("doc_id"))
    index = line_dedup.add_documents(index, rows.where("doc_id = 3"))
    found = line_dedup.without_repeats(rows.where("doc_id != 2"), index).collect()
    assert {r["doc_id"]: r["kept_text"] for r in found} == {1: first, 3: ""}


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies(documents, texts, width):
    sets = {}
    for doc_id, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
        sets[doc_id] = {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = minhash_dedup.near_duplicates(documents, width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        a: (len(sets[a]), group[a]) for a in sets}


def test_leaked_items(spark):
    pick = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    items = [(k, " ".join(pick.choices(words, k=20 + k))) for k in range(10)] + [(50, None), (51, "too short")]
    rows = [(k, " ".join(pick.choices(words, k=60))) for k in range(20)] + ODD
    rows += [(100 + k, f"{rows[k][1]} {items[k][1].upper()}! {rows[k + 1][1]}") for k in range(10)]
    changed = items[9][1].split()
    changed[0] = "other"
    rows.append((200, "before it " + " ".join(changed)))
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + k, k) for k in range(10)} | {(200, 9)}


def test_leaked_items_with_shared_ids(spark):
    pick = random.Random(8)
    a, b, c = (" ".join(f"w{pick.randrange(300)}" for _ in range(30)) for _ in range(3))
    items = spark.createDataFrame([(0, a), (0, a), (1, a), (2, b), (2, c), (None, c)], "item_id long, text string")
    rows = spark.createDataFrame([(10, f"so {a}"), (11, b), (12, f"{b} and {c}")], "doc_id long, text string")
    found = decontamination.leaked_items(rows, items).collect()
    assert sorted(((r["doc_id"], r["item_id"], r["start"], r["similarity"]) for r in found), key=str) == [
        (10, 0, 1, 1.0), (10, 1, 1, 1.0), (11, 2, 0, 1.0), (12, 2, 0, 1.0), (12, 2, 31, 1.0), (12, None, 31, 1.0)]


@pytest.mark.parametrize("lost", [0, 3])
def test_leaked_item_that_lost_a_word_where_the_document_starts(spark, lost):
    pick = random.Random(9)
    items = [(k, [f"w{pick.randrange(900)}" for _ in range(60)]) for k in range(12)]
    rows = [(k, " ".join(words[:lost] + words[lost + 1:] + ["and", "more", "words"])) for k, words in items]
    found = decontamination.leaked_items(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(k, " ".join(words)) for k, words in items], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["start"]) for r in found} == {(k, k, 0) for k, _ in items}


def test_mix_meets_its_targets(documents):
    sized = mixing.with_key(documents.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))).cache()
    mix = mixing.take_words(sized, mixing.source_cuts(sized, mixing.source_targets(sized))).collect()
    total = {}
    for r in mix:
        assert 0 <= r["taken"] <= 2 * r["size"]
        total.setdefault(r["source"], [r["target"], 0])[1] += r["taken"]
    assert len(mix) == documents.count() and None in total
    assert all(abs(target - taken) <= 1 for target, taken in total.values())
    assert sum(t for t, _ in total.values()) == pytest.approx(1.5 * sum(r["size"] for r in mix))


def test_mixed_corpus_holds_the_words_it_takes(spark, documents, texts):
    sized = mixing.with_key(documents.select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    cuts = mixing.source_cuts(sized, mixing.source_targets(sized))
    targets = {r["doc_id"]: r["taken"] for r in mixing.take_words(sized, cuts).collect()}
    whole, written = dict(texts), {}
    mix = mixing.mix_corpus(spark, documents)
    assert mix.columns == [*documents.columns, "epoch", "taken"]
    for r in mix.collect():
        found = re.findall(r"[^ \t-\r]+", r["text"])
        assert whole[r["doc_id"]].startswith(r["text"]) and len(found) == r["taken"]
        assert r["n_chars"] == len(r["text"]) and r["key"] == "clash"
        written[r["doc_id"]] = written.get(r["doc_id"], 0) + len(found)
    assert written == {k: n for k, n in targets.items() if n}


def test_token_counts_match_the_tokenizer(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    found = token_counts.count_tokens(documents, path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {
        i: len(known.encode(t or "", add_special_tokens=False)) for i, t in texts}


def test_languages_are_told_apart(spark):
    pick = random.Random(6)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ber", "ung", "ein"], "cc": ["ño", "qui", "ella", "dor"]}
    rows = [(k, " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for k, lang in enumerate(list(syllables) * 40)]
    learn = spark.createDataFrame(rows[:90], "doc_id long, text string, lang string")
    model = language_id.learn_languages(learn)
    judged = spark.createDataFrame([r[:2] for r in rows[90:]] + [(900, None), (901, "12 !")], "doc_id long, text string")
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(judged, model).collect()}
    assert found == {r[0]: r[2] for r in rows[90:]} | {900: "und", 901: "und"}


def test_severity_of_held_out_texts(spark):
    """The harmful words are made up for the test."""
    pick = random.Random(7)
    rows = []
    for k in range(600):
        grade = k % 3
        said = pick.choices([f"w{chr(97 + j)}" for j in range(26)], k=30) + ["grumbly"] * (grade == 1) + ["vilest"] * (grade == 2)
        rows.append((k, " ".join(pick.sample(said, len(said))), grade))
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_severity(table.select("doc_id", "text"), table.where("doc_id < 450").select("doc_id", "grade"))
    judged = table.where("doc_id >= 450").select("doc_id", "text")
    found = toxicity.grade_texts(judged, model).collect()
    assert all(round(r["severity"]) == r["doc_id"] % 3 and r["toxic"] == (r["doc_id"] % 3 > 0) for r in found)


@pytest.mark.parametrize("url,expected", [
    (None, ("", "", None, "allow")),
    ("no scheme/es/", ("", "", None, "allow")),
    ("http://A.Example.ORG/es/1", ("a.example.org", "/es/1", "example.org/es/", "block")),
    ("http://example.org/en/12?x", ("example.org", "/en/12", "example.org/en/1", "block")),
    ("http://notexample.org/es/", ("notexample.org", "/es/", "org/", "allow")),
    ("http://example.org", ("example.org", "", None, "allow")),
    ("http://a.net/casino-x/poker", ("a.net", "/casino-x/poker", None, "block")),
    ("http://a.net/casino", ("a.net", "/casino", None, "allow")),
    ("http://essex.net/sussex", ("essex.net", "/sussex", None, "allow")),
    ("http://a.net/xxx.html", ("a.net", "/xxx.html", None, "block")),
])
def test_addresses(spark, url, expected):
    page = spark.createDataFrame([(1, url, "x")], "page_id long, url string, html string")
    assert tuple(url_filter.judge_urls(page).first()[1:5]) == expected


def test_terms_of_a_table_against_a_plain_search(spark):
    pick = random.Random(6)
    table = spark.createDataFrame(
        [("Ab", 1), ("ab", 2), ("abc", 3), ("c", 1), ("b-c", 1), ("é", 4), (None, 5), ("", 5), ("a", None), ("b", 0)],
        "term string, weight int")
    terms = url_filter.read_terms(table)
    assert terms == {"ab": 2, "abc": 3, "c": 1, "b-c": 1, "é": 4}
    urls = ["".join(pick.choices("aAbcé-/", k=pick.randrange(14))) for _ in range(600)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, (), terms, 4).collect()}
    for k, url in enumerate(urls):
        weight = sum(w for t, w in terms.items()
                     if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", url.lower()))
        assert found[k] == ("block" if weight >= 4 else "allow"), url
    assert {"block", "allow"} == set(found.values())
    assert url_filter.judge_urls(pages, (), {}).where("verdict = 'block'").count() == 0
    with pytest.raises(ValueError):
        url_filter.read_terms(table, 4)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    items = spark.createDataFrame([], "item_id long, text string")
    assert substring_dedup.without_repeated_passages(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert minhash_dedup.near_duplicates(empty).count() == 0
    assert decontamination.leaked_items(empty, items).count() == 0
    assert mixing.mix_corpus(spark, empty).count() == 0
