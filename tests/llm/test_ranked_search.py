"""The index against plain sums, and ranked documents against a score of every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import ranked_search
from eventide.llm.grid_index import GridIndex

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("terms,documents,share", [(1, 1, 1), (5, 40, 0.1), (300, 17, 0.1), (90, 3000, 0.3)])
def test_index_finds_the_highest_sums(terms, documents, share):
    pick = np.random.default_rng(terms)
    cells = pick.choice(terms * documents, int(terms * documents * share), replace=False)
    row, column = cells // documents, cells % documents
    grid = np.zeros((terms, documents), np.int64)
    grid[row, column] = pick.integers(1, 30, len(cells))  # few values, so sums tie
    index = GridIndex(row, column, grid[row, column])
    for _ in range(10):
        rows = pick.choice(terms, min(terms, 12), replace=False)
        repeats = pick.integers(1, 4, len(rows))
        sums = repeats @ grid[rows]
        expected = [k for k in np.lexsort((np.arange(documents), -sums)) if sums[k]][:20]
        found, scores = index.search(rows, repeats, 20)
        assert found.tolist() == expected and scores.tolist() == sums[expected].tolist()


def test_index_without_cells():
    none = np.zeros(0, np.int64)
    assert len(GridIndex(none, none, none).search(np.array([0]), np.array([1]), 5)[0]) == 0


def score_pairs(documents, items, most):
    """Every item's ranking by scoring all documents."""
    def terms(text):
        return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]

    held = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    total = sum(sum(counts.values()) for _, counts in held)
    df = Counter(term for _, counts in held for term in counts)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            m = 75 + 25 * sum(counts.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
                        for t in terms(text) if t in counts)
            scores.append((-score, doc_id))
        rows += [(item_id, k, doc_id, -score)
                 for k, (score, doc_id) in enumerate(sorted(scores)[:most], 1) if score]
    return rows


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(8)
    words = [f"{w}{k}" for w in ("Ape", "bée", "ÉLAN", "语言") for k in range(12)]
    texts = [pick.choice([" ", "-", "\n", "_"]).join(pick.choices(words, k=pick.choice([1, 5, 40, 200])))
             for _ in range(150)]
    return list(enumerate([*texts, *texts[:40], None, "", " .,\x00", "Ape1 " * 3000]))


@pytest.mark.parametrize("portion_bytes", [16_000_000, 200])
def test_ranking_equals_scores_of_all_pairs(spark, corpus, monkeypatch, portion_bytes):
    monkeypatch.setattr(ranked_search, "PORTION_BYTES", portion_bytes)
    pick = random.Random(9)
    items = [(k, " ".join(pick.choice(corpus)[1] or "" for _ in range(2))[:300]) for k in range(12)]
    items += [(50, "no such term"), (51, ""), (52, "ape1 APE1 ape2")]
    documents = spark.createDataFrame([(*row, 1, "clash") for row in corpus],
                                      "doc_id long, text string, score int, item_id string").repartition(3)
    queries = spark.createDataFrame([*items, items[0], (53, None)], "item_id long, text string")
    found = ranked_search.rank_documents(spark, documents, queries, most=7)
    assert sorted(map(tuple, found.collect())) == score_pairs(corpus, items, 7)


def test_small_blocks_give_the_same_ranking(spark, corpus):
    import pyarrow as pa

    batch = pa.RecordBatch.from_pylist([{"terms": [1, 2]}] * 2500)
    assert [block.num_rows for block in ranked_search.blocks(iter([batch] * 8))] == [17000, 3000]


def test_no_documents_and_no_items(spark, corpus):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ape")], "item_id long, text string")
    assert ranked_search.rank_documents(spark, empty, items).count() == 0
    documents = spark.createDataFrame(corpus, "doc_id long, text string")
    assert ranked_search.rank_documents(spark, documents, items.where("item_id > 1")).count() == 0
