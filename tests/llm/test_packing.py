"""Packed sequences give every document back, leave no padding and share the cost."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from eventide.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_sequences(pieces, longest):
    """No gap and no overlap; full or a power of two."""
    sequences = defaultdict(list)
    for doc_id, start, length, sequence, offset in pieces:
        sequences[sequence].append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end == longest or (end < longest and end & (end - 1) == 0)
    return sequences


@pytest.mark.parametrize("lengths", [[], [1], [7], [64], [65, 64, 1], [63] * 40, [1] * 300, [40] * 9 + [33]])
def test_assign_places_every_token_once(lengths):
    lengths = np.array(lengths, np.int64)
    pieces = list(packing.assign(lengths, 64))
    check_sequences(pieces, 64)
    placed = [set() for _ in lengths]
    for k, start, length, _, _ in pieces:
        assert placed[k].isdisjoint(range(start, start + length))
        placed[k] |= set(range(start, start + length))
    assert [len(x) for x in placed] == lengths.tolist()


def test_costs_are_balanced():
    lengths = np.array([random.Random(k).choice([30, 90, 200, 700, 1500]) for k in range(4000)])
    spent = defaultdict(int)
    full = defaultdict(int)
    for _, _, length, sequence, _ in packing.assign(lengths):
        spent[sequence] += packing.cost(length)
        full[sequence] += length
    costs = np.array([spent[k] for k in spent if full[k] == 2048])
    in_order = np.add.reduceat(packing.cost(lengths), np.arange(0, len(lengths), 5))
    assert costs.std() / costs.mean() < 0.25 * in_order.std() / in_order.mean()


def test_documents_come_back(spark, tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    pick = random.Random(3)
    words = ["Ape", "bee,", "cat.", "élan", "don't", "<|endoftext|>", "语言", "\n", "x" * 90, " ", "3.14"]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 3, 30, 90]))) for _ in range(80)]
    texts += [None, "", " \n", "word " * 500, "word " * 500]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string, start int")
    found = packing.pack(documents.repartition(3, "doc_id"), tokenizer_file, longest=128).collect()
    check_sequences([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in found], 128)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    got = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got[r.doc_id])
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(r.ids) == 4 * r.length
    for k, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert got[k] == expected
        assert all(r.doc_tokens == len(expected) for r in found if r.doc_id == k)


def test_repeated_and_missing_ids_and_no_documents(spark, tokenizer_file):
    schema = "doc_id long, text string"
    documents = spark.createDataFrame([(1, "ape"), (1, "ape"), (None, "bee")], schema)
    assert packing.pack(documents, tokenizer_file).count() >= 3
    assert packing.pack(spark.createDataFrame([], schema), tokenizer_file).count() == 0
