"""Grade how toxic texts are by cumulative-link ordinal regression.

Severity grades are ordered, so one weight per word serves every grade and
only the thresholds between neighbouring grades differ:
P(grade >= k) = sigmoid(sum of the text's weights - threshold k).  The sum of
these probabilities over k is the expected severity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_root, ship_package
from eventide.sources.tables import read_table

# Bounds of what the model is fitted on: labelled texts, and words with a weight.
MOST_LABELLED = 20_000
MOST_WORDS = 1_000
LEAST_TEXTS = 5
REJECT_FROM = 0.5

LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class SeverityModel:
    """weights: by word; thresholds: rising, between neighbouring grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, texts: pa.Array) -> np.ndarray:
        """Expected grade of each text; null counts as empty."""
        known = self.weights.keys()
        score = np.array([
            sum(self.weights[w] for w in known & set(LETTERS.findall((text or "").lower())))
            for text in (value.as_py() for value in texts)], float)
        return sigmoid(score[:, None] - self.thresholds).sum(axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ordinal(rows: np.ndarray, words: np.ndarray, grades: np.ndarray, n_words: int,
                n_grades: int, steps: int = 400, rate: float = 0.1,
                penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by maximum likelihood.

    `rows` and `words` list which text has which word.  Adam steps over all
    texts; after each step the thresholds are put back in order.
    """
    n = len(grades)
    above = np.array([(grades >= k).mean() for k in range(1, n_grades)]).clip(1e-4, 1 - 1e-4)
    values = np.concatenate([np.zeros(n_words), np.log(1 / above - 1)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    each = np.arange(n)
    for step in range(1, steps + 1):
        weights, thresholds = values[:n_words], values[n_words:]
        score = np.bincount(rows, weights[words], minlength=n)
        reach = np.column_stack([np.ones(n), sigmoid(score[:, None] - thresholds), np.zeros(n)])
        slope = reach * (1 - reach)
        low, high = reach[each, grades], reach[each, grades + 1]
        likelihood = np.maximum(low - high, 1e-9)
        pull = (low + high - 1) / n
        gradient = np.zeros_like(values)
        gradient[:n_words] = (np.bincount(words, pull[rows], minlength=n_words)
                              + penalty * weights)
        lower = np.bincount(grades, slope[each, grades] / likelihood, minlength=n_grades)
        upper = np.bincount(grades, slope[each, grades + 1] / likelihood, minlength=n_grades)
        gradient[n_words:] = (lower[1:] - upper[:-1]) / n
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        values = values - rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        values[n_words:] = np.maximum.accumulate(
            values[n_words:] + 0.0) + 1e-3 * np.arange(n_grades - 1)
    return values[:n_words], values[n_words:]


def fit_severity(documents: DataFrame, grades: DataFrame,
                 most: int = MOST_LABELLED) -> SeverityModel:
    """Fit on documents (doc_id, text) with grades (doc_id, grade from 0).

    At most `most` graded rows, chosen by a hash of doc_id, are used; their
    words are counted by Spark, and only the words that tell grades apart
    best reach the driver.  Rows without a grade or text don't count.
    """
    checkpoint_root(documents.sparkSession)
    chosen = (grades.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull())
              .dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64(F.lit(11), "doc_id"), "doc_id").limit(most))
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    texts = (documents.select("doc_id", "text").where(F.col("text").isNotNull())
             .join(F.broadcast(chosen), "doc_id")
             .select("doc_id", "grade", found.alias("words")).checkpoint())
    sizes = {r["grade"]: r["count"] for r in texts.groupBy("grade").count().collect()}
    total, harmful = sum(sizes.values()), sum(n for g, n in sizes.items() if g > 0)
    n_grades = max(sizes, default=0) + 1
    if not harmful or harmful == total:
        return SeverityModel({}, np.full(max(1, n_grades - 1), 35.0 if not harmful else -35.0))
    expected = F.col("texts") * (harmful / total)
    contrast = (F.col("harmful") - expected) ** 2 / expected
    vocabulary = [r["word"] for r in (
        texts.select("grade", F.explode("words").alias("word")).groupBy("word")
        .agg(F.count(F.lit(1)).alias("texts"),
             F.count_if(F.col("grade") > 0).alias("harmful"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .orderBy(contrast.desc(), "word").limit(MOST_WORDS).collect())]
    place = {word: k for k, word in enumerate(vocabulary)}
    known = F.array(*[F.lit(w) for w in vocabulary]) if vocabulary else F.array().cast("array<string>")
    rows, words, levels = [], [], []
    for r in texts.select("grade", F.array_intersect("words", known).alias("words")).collect():
        rows += [len(levels)] * len(r["words"])
        words += [place[w] for w in r["words"]]
        levels.append(r["grade"])
    weights, thresholds = fit_ordinal(np.array(rows, np.int64), np.array(words, np.int64),
                                      np.array(levels), len(vocabulary), n_grades)
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), thresholds)


def grade_texts(documents: DataFrame, model: SeverityModel,
                reject_from: float = REJECT_FROM) -> DataFrame:
    """doc_id, severity (expected grade), toxic (severity from `reject_from`) of every text.

    A null or empty text has no words and gets what the thresholds alone say.
    """
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity = model.severity(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(severity), pa.array(severity >= reject_from)],
                ["doc_id", "severity", "toxic"])

    return documents.select("doc_id", "text").mapInArrow(
        grade, "doc_id long, severity double, toxic boolean")


def label_grades(labels: DataFrame) -> DataFrame:
    """Grade 0: not toxic; 1: toxic in a text of good quality; 2: toxic and of poor quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 0, 0).when(
        F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).alias("grade"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is to be rejected."""
    ship_package(spark)
    documents = read_table(spark, sf_dir, "documents")
    model = fit_severity(documents, label_grades(read_table(spark, sf_dir, "labels")))
    return grade_texts(documents, model)


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model doesn't reject, with all their columns.

    The model judges the text of each row where it stands, so nothing is
    shuffled or joined.
    """
    ship_package(documents.sparkSession)
    model = fit_severity(documents, label_grades(labels))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity = model.severity(batch.column("text"))
            yield batch.filter(pa.array(severity < REJECT_FROM))

    return documents.mapInArrow(keep, documents.schema)
