"""Toxicity of texts whose insults may be disguised.

Writers hide insults behind look-alike characters, gaps and repeated letters.
That is treated as a noisy channel: a disguised word is a lattice of what each
character may stand for, and Viterbi decoding finds the reading that a
character language model of the corpus likes best. The restored words are then
scored by weights learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import column_function, documents
from tessera.session import load_table

TRAINING_ROWS = 20_000  # labelled documents that the weights are learned from, at most
LEAST_DOCUMENTS = 5  # toxic documents that a weighted word stands in
LEAST_EVIDENCE = 4.0  # standard errors by which a weight differs from none
FOLDS = 5
KNOWN_WORDS = 500_000  # judged words a worker remembers before it starts afresh
WORDS_AT_ONCE = 50_000  # words whose letters are counted together
COMMON_TIMES, COMMON_SHARE = 5, 1e-5  # a common word comes as often, and is that share of all words

# Letters a to z are 1 to 26; 0 is a word's edge, 27 any other letter.
SYMBOLS = 28
ORDER = 4
STATES = SYMBOLS ** (ORDER - 1)
# What a character may stand for besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SEPARATORS = set(" .-_*'~!")
SUBSTITUTED, SKIPPED, BROKEN, COLLAPSED, UNREAD = -1.0, -0.5, -2.5, -0.5, -12.0  # log costs in the channel

# Three or more single letters or look-alikes with up to three separators
# between them. It may start and end at any punctuation. Letters and separators
# have no character in common, so a search never goes back over a run.
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+])(?:[ ._*~'-]{1,3}(?:[^\W_]|[@$!|+])){2,}(?![^\W_])")
DISGUISED = re.compile(r"([^\W\d_])\1\1|[^\W\d_][\x20\d@$!|+*._~-]+[^\W\d_]|[\d@$!|+*][^\W\d_]|[^\W\d_][\d@$!|+*]")
DOUBLED = re.compile(r"([^\W\d_])\1")
PUNCTUATION = "\"'.,;:?!()[]{}<>#%&*-_=/\\"
OPENING = PUNCTUATION.replace("!", "").replace("*", "")  # before a word, these two may be letters


class Language(NamedTuple):
    """What words look like in a corpus."""
    letters: array  # log-probabilities of a letter after three others
    common: frozenset[str]  # common words with a doubled letter


def _code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def letter_counts(words: dict[str, int]) -> np.ndarray:
    """How often each letter follows three others in ``words``, which have only
    letters and come as often as their value says. A word has edges before it
    and one after it."""
    points = np.frombuffer("   ".join(["", *words, ""]).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    codes = np.where(points == ord(" "), 0, np.where((points >= 97) & (points <= 122), points - 96, SYMBOLS - 1))
    at = ((codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]) * SYMBOLS + codes[3:]
    inside = (codes[3:] > 0) | (codes[2:-1] > 0)
    times = np.repeat(np.fromiter(words.values(), dtype=np.int64, count=len(words)),
                      np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    return np.bincount(at[inside], weights=times, minlength=SYMBOLS ** ORDER).astype(np.int64)


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the letter sequences in undisguised words, and of the words
    with a doubled letter."""
    counts, words = np.zeros(SYMBOLS ** ORDER, dtype=np.int64), Counter()

    def add_up() -> pa.RecordBatch:
        plain: dict[str, int] = {}
        for word, count in words.items():
            word = word.strip(PUNCTUATION)
            if word.isalpha():
                plain[word] = plain.get(word, 0) + count
        words.clear()
        for part in batched(plain.items(), WORDS_AT_ONCE):
            np.add(counts, letter_counts(dict(part)), out=counts)
        doubled = {word: count for word, count in plain.items() if DOUBLED.search(word)}
        return pa.RecordBatch.from_arrays([pa.nulls(len(doubled), pa.int64()), pa.array(doubled, pa.string()),
                                           pa.array(doubled.values(), pa.int64())], ["letters", "word", "count"])

    for batch in batches:
        for text in batch["text"]:
            words.update((text.as_py() or "").lower().split())
            if len(words) > KNOWN_WORDS:
                yield add_up()
    yield add_up()
    at = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.nulls(len(at), pa.string()), pa.array(counts[at])],
                                     ["letters", "word", "count"])


def letter_model(docs: DataFrame) -> Language:
    """Letter sequences and common words, counted over all of ``docs``. The
    table of letters has a fixed size of 28 to the fourth, and at most one in
    ``COMMON_SHARE`` words is common."""
    counted = docs.select("text").mapInArrow(_count_letters, "letters long, word string, count long").groupBy(
        "letters", "word").agg(F.sum("count").alias("count")).persist()
    rows = counted.where("letters is not null").toPandas()
    counts = np.zeros(SYMBOLS ** ORDER)
    counts[rows["letters"].to_numpy(dtype=np.int64)] = rows["count"].to_numpy(dtype=float)
    counts = counts.reshape((SYMBOLS,) * ORDER)
    least = max(COMMON_TIMES, COMMON_SHARE * float(counts[..., 0].sum()))
    common = frozenset(r.word for r in counted.where(F.col("word").isNotNull() & (F.col("count") >= least)).collect())
    counted.unpersist()
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for known in range(ORDER):  # each context leans on the shorter one where it has few counts
        seen = counts.sum(axis=tuple(range(ORDER - 1 - known)))
        chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
    return Language(array("f", np.log(chance).astype(np.float32).tobytes()), common)


@cache
def _readings(char: str) -> list[tuple[int, str, float]]:
    """Code, letter and cost of the letters that a character may stand for."""
    letters = [(char, 0.0)] if char.isalpha() else [(c, SUBSTITUTED) for c in LOOK_ALIKES.get(char, "")]
    return [(_code(letter), letter, cost) for letter, cost in letters]


def restore(word: str, language: Language) -> str:
    """The likeliest reading of a disguised word in lower case. A gap may lie in
    a word or between two, so the reading may be several words. Any character
    may also stand for itself.

    A state is the last three letters as one number, 0 at a word's start. It
    keeps its last character and a pointer to the ones before, so that time and
    memory grow in proportion to the word.
    """
    chances = language.letters
    states: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    before = ""
    for char in word:
        following: dict[int, tuple[float, tuple | None]] = {}
        readings, gap, repeated = _readings(char), char in SEPARATORS, char == before
        itself = not gap and not char.isalpha()
        if char.isalpha() and not repeated:  # most characters: one way on from each state
            code = readings[0][0]
            for state, (score, path) in states.items():
                at = state * SYMBOLS + code
                reached, total = at % STATES, score + chances[at]
                if reached not in following or following[reached][0] < total:
                    following[reached] = (total, (path, char))
            states, before = following, char
            continue
        for state, (score, path) in states.items():
            steps = []
            for code, letter, cost in readings:
                at = state * SYMBOLS + code
                steps.append((at % STATES, score + cost + chances[at], letter))
            if gap:
                steps.append((state, score + SKIPPED, ""))
                if state:
                    steps.append((0, score + BROKEN + chances[state * SYMBOLS], " "))
            if repeated:
                steps.append((state, score + COLLAPSED, ""))
            if itself:
                steps.append((0, score + UNREAD, char))
            for reached, total, letter in steps:
                if reached not in following or following[reached][0] < total:
                    following[reached] = (total, (path, letter) if letter else path)
        states, before = following, char
    last = max(states, key=lambda state: states[state][0] + (chances[state * SYMBOLS] if state else 0.0))
    path, letters = states[last][1], []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def tokens(text: str | None) -> set[str]:
    """The distinct words of a text in lower case as written, and its runs of
    spaced letters."""
    text = (text or "").lower()
    found = set(text.split())
    found.update(spaced[0] for spaced in SPACED.finditer(text))
    return found


class WordReader:
    """The distinct words of a text, disguised ones restored."""

    def __init__(self, language: Language):
        self.language, self.known = language, {}

    def read(self, token: str) -> str:
        """The word or words of a token, with blanks between them."""
        word = self.known.get(token)
        if word is None:
            word = token.lstrip(OPENING).rstrip(PUNCTUATION)
            doubled = DOUBLED.search(word)
            if (doubled or not word.isalpha()) and DISGUISED.search(word):
                word = restore(word, self.language)
            elif doubled and word not in self.language.common:
                word = f"{word} {restore(word, self.language)}"  # a rare word may well be spelled so
            if len(self.known) > KNOWN_WORDS:
                self.known.clear()
            self.known[token] = word
        return word

    def words(self, text: str | None) -> set[str]:
        found = set(map(self.read, tokens(text)))
        for several in [w for w in found if " " in w]:
            found.remove(several)
            found.update(several.split())
        found.discard("")
        return found


def forms(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which words of one stem share."""
    return word, word[:5] + "*", word[:7] + "*"


def strongest(word: str, weights: dict[str, float]) -> float:
    """The strongest weight that a word or a beginning of it has, 0 for none."""
    return max(weights.get(form, 0.0) for form in forms(word))


def evidence(words: set[str] | list[str], weights: dict[str, float]) -> float:
    """The sum of the strongest weights of all words."""
    return math.fsum(strongest(word, weights) for word in words)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth, by its id's checksum."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def learn_words(docs: DataFrame, labels: DataFrame, language: Language,
                rows: int = TRAINING_ROWS) -> tuple[dict[str, float], float, float]:
    """Weights of telling words, and the slope and offset that turn the sum of
    their weights into the log-odds of being toxic.

    Learned from up to ``rows`` labelled documents that are not held out. That
    bound also holds for what is broadcast and what reaches the driver.
    """
    chosen = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    words = column_function(lambda: lambda text, r=WordReader(language): sorted(r.words(text)), "array<string>")
    read = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", words("text").alias("words")).persist()
    sizes = {r.toxic: r.n for r in read.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(0) or not sizes.get(1):
        read.unpersist()
        return {}, 1.0, math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))
    a, b = F.col("toxic_in") + 0.5, F.col("clean_in") + 0.5
    weight = F.log(a / (sizes[1] + 1)) - F.log(b / (sizes[0] + 1))
    stems = column_function(lambda: lambda ws: list({f for w in ws for f in forms(w)}), "array<string>")
    telling = read.select("toxic", F.explode(stems("words")).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic_in"), F.sum(1 - F.col("toxic")).alias("clean_in")).where(
        F.col("toxic_in") >= LEAST_DOCUMENTS).select("word", weight.alias("weight"), F.sqrt(1 / a + 1 / b).alias("error"))
    weights = {r.word: r.weight for r in telling.where(F.col("weight") > LEAST_EVIDENCE * F.col("error")).collect()}
    total = column_function(lambda: lambda ws: evidence(ws, weights), "double")
    sums = read.select("toxic", total("words").alias("total")).groupBy("toxic", "total").count().collect()
    read.unpersist()
    slope, offset = fit_odds(np.array([r.total for r in sums]), np.array([r.toxic for r in sums]),
                             np.array([r["count"] for r in sums]))
    return weights, slope, offset


def fit_odds(x: np.ndarray, y: np.ndarray, times: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton steps, slightly drawn to
    zero so that separable data has a solution."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1).astype(float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (times * (y - p)) - 0.01 * beta
        step = np.linalg.solve((design * (times * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def toxicity(language: Language, weights: dict[str, float], slope: float, offset: float) -> Callable[..., Column]:
    """A function from a text column to the probability that it is toxic. Null
    and empty texts get what a text without telling words gets.

    Nearly all words tell nothing. A worker remembers these, so that it takes
    them out of a text at once and reads only the others."""
    def start() -> Callable[[str | None], float]:
        reader, silent = WordReader(language), set()

        def score(text: str | None) -> float:
            telling: dict[str, float] = {}
            for token in tokens(text) - silent:
                found = {word: weight for word in reader.read(token).split() if (weight := strongest(word, weights))}
                if not found:
                    silent.add(token)
                telling.update(found)
            if len(silent) > KNOWN_WORDS:
                silent.clear()
            odds = slope * math.fsum(telling.values()) + offset
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        return score
    return column_function(start, "double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of the labelled ones."""
    docs = documents(spark, data_dir, "doc_id", "text")
    language = letter_model(docs)
    score = toxicity(language, *learn_words(docs, load_table(spark, data_dir, "labels"), language))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
