"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it breaks, and later rules are
not tried. On a sample, each rule's cost and its share of rejected documents
are measured, and the rules that reject most per second go first. The order
changes the time only, never a verdict. What a rule measures in a text is
measured when a rule first asks for it, so a document that a cheap rule rejects
costs no more than that rule.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable
from time import perf_counter_ns
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import column_function, documents, utf8

SAMPLE_ROWS = 500  # rows on which costs and rejections are measured
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first
LETTERS = bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 0xC0)
WINDOW = 5

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows that are found twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(windows) == len(set(windows)):
        return 0
    seen, covered, end = Counter(windows), 0, 0
    for start, words_here in enumerate(windows):
        if seen[words_here] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def repeated_line_count(m: Measures) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in m.text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class Measures(dict):
    """Measures of a text by name, each taken when it is first asked for."""

    taken: dict[str, Callable[[Measures], Any]] = {
        "words": lambda m: m.text.split(),
        "n_words": lambda m: len(m["words"]),
        "word_chars": lambda m: len(m.text.translate(None, BLANKS + CONTINUATION)),
        "n_symbols": lambda m: len(m.text) - len(m.text.translate(None, SYMBOLS)),
        "n_dup_lines": repeated_line_count,
        "n_repeat_words": lambda m: repeated_words(m["words"]),
        "base_failed": lambda m: too_short(m.text, m) or repetitive(m.text, m),
    }

    def __init__(self, text: bytes):
        super().__init__()
        self.text = text

    def __missing__(self, name: str) -> Any:
        value = self[name] = self.taken[name](self)
        return value


# Each rule takes a text and its measures and says whether the text breaks it.
Rule = Callable[[bytes, Measures], bool]


def too_short(text: bytes, m: Measures) -> bool:
    """Under ten words."""
    return m["n_words"] < 10


def repetitive(text: bytes, m: Measures) -> bool:
    """Over a fifth of the words stand in windows that the text repeats."""
    return 100 * m["n_repeat_words"] > 20 * m["n_words"]


def many_symbols(text: bytes, m: Measures) -> bool:
    """Markup and decoration: over one symbol for ten words."""
    return 10 * m["n_symbols"] > m["n_words"]


def repeated_lines(text: bytes, m: Measures) -> bool:
    """Over half of the lines stood earlier in the text."""
    return 2 * m["n_dup_lines"] > (text.count(b"\n") + 1)


def odd_word_length(text: bytes, m: Measures) -> bool:
    """Words of under 2 or over 20 characters on average."""
    return not 2 * m["n_words"] <= m["word_chars"] <= 20 * m["n_words"]


def few_letters(text: bytes, m: Measures) -> bool:
    """Under half of the characters in words are letters."""
    return 2 * (len(text) - len(text.translate(None, LETTERS))) < m["word_chars"]


def shouting(text: bytes, m: Measures) -> bool:
    """Over half of all ASCII letters are capitals."""
    small = sum(map(text.count, b"abcdefghijklmnopqrstuvwxyz"))
    capitals = sum(map(text.count, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return capitals > small


def very_compressible(text: bytes, m: Measures) -> bool:
    """Text that shrinks to under a tenth says the same over and over."""
    return 10 * len(zlib.compress(text, 1)) < len(text)


RULES: tuple[Rule, ...] = (too_short, repetitive, many_symbols, repeated_lines, odd_word_length, few_letters, shouting,
                           very_compressible)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per cost, the most profitable first, measured
    on up to ``sample_rows`` random rows. A rule's cost includes the measures
    that it needs. Only the times and verdicts of those rows reach the driver."""
    def trial() -> Callable[[bytes], list[list[int]]]:
        def try_all(text: bytes) -> list[list[int]]:
            out = []
            for rule in rules:
                start = perf_counter_ns()
                broken = rule(text, Measures(text))
                out.append([perf_counter_ns() - start, int(broken)])
            return out
        return try_all

    tried = column_function(trial, "array<array<long>>")(utf8(F.col("text")))
    rows = [r[0] for r in docs.where(F.rand(7) < 0.1).select(tried).limit(sample_rows).collect() if r[0]]
    if not rows:
        return rules
    cost = [sum(row[i][0] for row in rows) for i in range(len(rules))]
    rejected = [sum(row[i][1] for row in rows) for i in range(len(rules))]
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-rejected[i] / max(cost[i], 1), cost[i])))


def cascade(rules: tuple[Rule, ...]) -> Callable[[Column], Column]:
    """A function from a text column to whether the text passes all rules."""
    def start() -> Callable[[bytes], bool]:
        def passes(text: bytes) -> bool:
            m = Measures(text)
            return not any(rule(text, m) for rule in rules)
        return passes

    verdict = column_function(start, "boolean")
    return lambda text: verdict(utf8(text))


def measured_cascade(rules: tuple[Rule, ...]) -> Callable[[Column], Column]:
    """A function from a text column to all its measures and ``kept``."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def start() -> Callable[[bytes], dict]:
        def judge(text: bytes) -> dict:
            m = Measures(text)
            kept = not any(rule(text, m) for rule in rules)
            return {name: m[name] for name in names} | {"kept": kept}
        return judge

    verdict = column_function(start, f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')},kept:boolean>")
    return lambda text: verdict(utf8(text))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns. Null and
    empty texts have no words and go."""
    return docs.where(cascade(order_rules(docs))(F.col("text")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return docs.select("doc_id", measured_cascade(order_rules(docs))(F.col("text")).alias("q")).select("doc_id", "q.*")
