"""Predict the language of a text from the n-grams it contains.

One Bloom filter serves all languages: each slot holds a bitmask with one bit
per language, so a lookup of an n-gram, the AND of its slots, returns every
language that has it.  A text's hits are counted per language, corrected for
the hits that the filter would give by chance, and the highest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.blocks import slices, text_buffer
from eventide.session import ship_package
from eventide.sources.tables import read_table

# The filter is learned from about this many texts of each language.
TEXTS_PER_LANGUAGE = 5_000
# An n-gram belongs to a language when it makes up this share of its n-grams.
LEAST_SHARE = 5e-5
SLOT_BITS = 19
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
BLOCK_BYTES = 4_000_000
GRAM = 4

# ASCII letters stay, other ASCII bytes become blanks, bytes of other letters stay.
FOLD = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], np.uint8)


@dataclass
class LanguageFilter:
    """languages: by bit; slots: one row of bitmask bytes per slot; chance: by language."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray

    def masks(self, grams: np.ndarray) -> np.ndarray:
        """Bitmask bytes of the languages that contain each n-gram."""
        found = None
        for at in slots_of(grams):
            mask = self.slots[at]
            found = mask if found is None else found & mask
        return found


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    mixed = grams ^ (grams >> np.uint32(15))
    return [(mixed * m) >> np.uint32(32 - SLOT_BITS) for m in MULTIPLIERS]


def grams_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Four-byte n-grams of the texts and the row of each, block by block.

    Only n-grams whose two inner bytes belong to a word count, so blanks can
    only mark where a word starts or ends.
    """
    data, at = text_buffer(pc.utf8_lower(texts))
    for start in range(0, len(data) - GRAM + 1, BLOCK_BYTES):
        block = FOLD[data[start:start + BLOCK_BYTES + GRAM - 1]]
        count = len(block) - GRAM + 1
        inside = (block[1:count + 1] != 32) & (block[2:count + 2] != 32)
        for back in range(1, GRAM):
            ends = at[1:] - back - start
            inside[ends[(ends >= 0) & (ends < count)]] = False
        places = np.flatnonzero(inside)
        wide = block.astype(np.uint32)
        grams = (wide[:count] | wide[1:count + 1] << np.uint32(8)
                 | wide[2:count + 2] << np.uint32(16) | wide[3:count + 3] << np.uint32(24))
        yield grams[places], np.searchsorted(at, places + start, side="right") - 1


def gram_counts(texts: DataFrame) -> DataFrame:
    """lang, gram and its number of occurrences, summed over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                names = part.column("lang").dictionary_encode()
                lang = names.indices.to_numpy().astype(np.uint64)
                for grams, rows in grams_of(part.column("text")):
                    keys, n = np.unique(lang[rows] << np.uint64(32) | grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [names.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                         pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    counted = texts.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(texts: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> LanguageFilter:
    """Learn the filter from rows of doc_id, text and lang, all not null.

    About `most` texts of each language, chosen by a hash of doc_id, are read.
    At most 1 / LEAST_SHARE n-grams of each language reach the driver.
    """
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(1.0, most / sizes[name])).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) / 1_000_000
    counts = gram_counts(texts.where(draw < share))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (counts.join(totals, "lang").where(F.col("n") >= LEAST_SHARE * F.col("total"))
              .select("lang", "gram").collect())
    slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 8))), np.uint8)
    for bit, name in enumerate(languages):
        grams = np.array([r["gram"] for r in common if r["lang"] == name], np.int64)
        for at in slots_of(grams.astype(np.uint32)):
            slots[at, bit // 8] |= np.uint8(1 << bit % 8)
    filled = np.array([(slots[:, b // 8] >> (b % 8) & 1).mean() for b in range(len(languages))])
    return LanguageFilter(languages, slots, filled ** len(MULTIPLIERS))


def corrected_shares(texts: pa.Array, model: LanguageFilter) -> np.ndarray:
    """Share of each text's n-grams that each language has, without chance hits."""
    total = np.zeros(len(texts))
    hits = np.zeros((len(texts), len(model.languages)))
    for grams, rows in grams_of(texts):
        total += np.bincount(rows, minlength=len(texts))
        masks = model.masks(grams)
        for bit in range(len(model.languages)):
            own = masks[:, bit // 8] >> np.uint8(bit % 8) & np.uint8(1)
            hits[:, bit] += np.bincount(rows, own, minlength=len(texts))
    shares = hits / np.maximum(total, 1)[:, None]
    return np.clip((shares - model.chance) / (1 - model.chance), 0, 1)


def predict_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score of every text.

    Null texts and texts without a letter are `und` with score 0, and so is
    everything when no language was learned.  A text too short for an n-gram
    gets the first language with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = pa.array([*known.languages, "und"])
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                texts = part.column("text")
                letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
                spoken = letters.to_numpy(zero_copy_only=False) & bool(known.languages)
                best = np.full(len(texts), len(known.languages))
                score = np.zeros(len(texts))
                if spoken.any():
                    shares = corrected_shares(texts, known)
                    best = np.where(spoken, shares.argmax(axis=1), best)
                    score = np.where(spoken, shares.max(axis=1), score)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), names.take(pa.array(best)), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of learning.

    Documents whose crc32(doc_id) leaves 2 when divided by 4 are held out.
    """
    ship_package(spark)
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    learn = documents.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = learn_languages(learn.select("doc_id", "text", "lang"))
    return (predict_languages(documents, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
