"""Grading texts by ordinal regression on rated documents.

A cumulative-link model: one set of weights over hashed text features gives a
document's worth, and ordered thresholds cut it into grades. So all grades
share what is learned, and the model gives an expected grade and the
probability of reaching any grade.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import column_function, documents, utf8
from tessera.session import load_table

TRAINING_ROWS = 20_000  # rated documents that the model is fitted on, at most
FEATURES = 1 << 16
STEPS, RATE, DECAY = 200, 0.1, 1e-4
SHAPES = ((re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]+"), b"A"), (re.compile(rb"[0-9]+"), b"9"))


def features(text: bytes) -> tuple[list[int], list[float]]:
    """Hashed features of a text, by rising number: its words, each weighing
    less the more there are, and the shares of word shapes, of repeats of the
    word before, and of common words."""
    words = text.split()
    values: Counter = Counter()
    if words:
        distinct = Counter(words)
        for word in distinct:
            values[crc32(word.lower()) % FEATURES] += len(distinct) ** -0.5
        shapes: Counter = Counter()
        for word, count in distinct.items():
            shape = word
            for pattern, letter in SHAPES:
                shape = pattern.sub(letter, shape)
            shapes[shape[:8]] += count
        shapes[b"repeat"] = sum(map(bytes.__eq__, words, words[1:]))
        shapes[b"common"] = len(words) - len(distinct)
        for shape, count in shapes.items():
            values[crc32(b"shape " + shape) % FEATURES] += 3 * count / len(words)
    order = sorted(values)
    return order, [values[i] for i in order]


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # in rising order, one fewer than grades

    def reach(self, index: list[int], value: list[float]) -> np.ndarray:
        """The probability of each grade above the lowest, or a better one."""
        worth = float(np.dot(self.weights[index], value)) if index else 0.0
        return 1 / (1 + np.exp(np.clip(self.thresholds - worth, -30, 30)))


def fit(rows: list[int], index: np.ndarray, value: np.ndarray, grades: np.ndarray, levels: int) -> OrdinalModel:
    """Fit by gradient steps. ``rows`` has each document's number of features,
    ``index`` and ``value`` the features of all documents one after another."""
    owner, count = np.repeat(np.arange(len(rows)), rows), len(grades)
    weights, gaps = np.zeros(FEATURES), np.zeros(levels - 1)
    first, second = (np.zeros(FEATURES + levels - 1) for _ in range(2))
    upto = np.array([(grades < k).mean() for k in range(1, levels)]).clip(0.01, 0.99)
    start = np.log(upto / (1 - upto))
    gaps[0], gaps[1:] = start[0], np.log(np.maximum(np.diff(start), 0.05))
    for step in range(1, STEPS + 1):
        thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
        worth = np.bincount(owner, weights[index] * value, minlength=count)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        below = 1 / (1 + np.exp(np.clip(worth[:, None] - edges, -30, 30)))  # P(grade < k) at each edge
        below[:, 0], below[:, -1] = 0, 1
        slope, here = below * (1 - below), np.arange(count)
        chance = np.maximum(below[here, grades + 1] - below[here, grades], 1e-9)
        upper, lower = slope[here, grades + 1] / chance, slope[here, grades] / chance
        by_edge = np.bincount(grades + 1, -upper, levels + 1) + np.bincount(grades, lower, levels + 1)
        tail = np.cumsum(by_edge[1:-1][::-1])[::-1] / count
        change = np.concatenate([np.bincount(index, (upper - lower)[owner] * value, FEATURES) / count + DECAY * weights,
                                 tail * np.concatenate([[1], np.exp(gaps[1:])])])
        first, second = 0.9 * first + 0.1 * change, 0.99 * second + 0.01 * change ** 2
        move = RATE * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, gaps = weights - move[:FEATURES], gaps - move[FEATURES:]
    return OrdinalModel(weights.astype(np.float32), np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])])))


def learn_grades(docs: DataFrame, ratings: DataFrame, levels: int, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit on up to ``rows`` of ``ratings`` (doc_id, grade from 0 to levels - 1;
    null grades are left out). The bound also holds for what is broadcast and
    for the features that reach the driver. Without ratings, all grades are
    equally likely."""
    chosen = ratings.where("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    read = column_function(lambda: lambda text: dict(zip(("index", "value"), features(text))),
                           "struct<index:array<int>,value:array<float>>")
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("grade").cast("int").alias("grade"), read(utf8(F.col("text"))).alias("f")).select("grade", "f.*").toArrow()
    if not table.num_rows:
        return OrdinalModel(np.zeros(FEATURES, np.float32), -np.log(levels / np.arange(1, levels) - 1))
    table = table.combine_chunks()
    index, value = table["index"].combine_chunks(), table["value"].combine_chunks()
    return fit(np.diff(index.offsets.to_numpy()), index.flatten().to_numpy(), value.flatten().to_numpy(),
               table["grade"].to_numpy(), levels)


def grader(model: OrdinalModel, wanted: int) -> Column:
    """Expected grade of the ``text`` column, and the probability of reaching
    the grade ``wanted``. Null and empty texts have no features and get what
    the thresholds alone give."""
    def grade(text: bytes) -> dict:
        reach = model.reach(*features(text))
        return {"expected_grade": float(reach.sum()), "tail": float(reach[wanted - 1])}
    return column_function(lambda: grade, "struct<expected_grade:double,tail:double>")(utf8(F.col("text")))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document from 0 (toxic and of low quality) over 1 (one of
    the two) to 2 (neither), and keep those that probably reach 2."""
    docs = documents(spark, data_dir, "doc_id", "text")
    ratings = load_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))
    graded = docs.select("doc_id", grader(learn_grades(docs, ratings, 3), 2).alias("g"))
    return graded.select("doc_id", "g.expected_grade", F.col("g.tail").alias("good_probability"),
                         (F.col("g.tail") >= 0.5).alias("kept"))
