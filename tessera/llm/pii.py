"""Personal data: patterns, and mentions that the patterns miss.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The same number or address often comes again in a form that they do
not match. A skip-chain conditional random field labels such loose mentions:
neighbouring mentions are linked, and so are mentions of the same digits or
address however far apart, and loopy message passing carries the labels of the
strict matches over these links. Its potentials are counted over the corpus.
Strict matches always stay, but the field also says how likely each of them is:
one that repeats is likelier than one among numbers that are no personal data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import column_function, documents

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of what is not personal data
MISSED = 0.05  # share of mentions that the patterns label wrongly, as assumed
FALSE = 0.01  # share of strict matches that are something else, as assumed
DIFFER = 0.01  # share of repeats that do not mean the same, as assumed
ROUNDS = 10

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT = re.compile("@")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOOSE_AT = re.compile(r" ?(?:\(at\)|\[at\]) ?", re.IGNORECASE)
LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]+)+", re.IGNORECASE)
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE_NUMBER = re.compile(r"[0-9](?:[\x20()./-]{0,2}[0-9])+")


class Mention(NamedTuple):
    start: int
    end: int
    label: int
    key: str  # equal for mentions of one thing
    shape: str


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _addresses(text: str, at: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses around each ``at``. Starting there and not at each letter
    keeps the time in proportion to the text."""
    free = 0
    for sign in at.finditer(text):
        if sign.start() < free:
            continue
        name = text[free:sign.start()]
        size = len(name) - len(name.rstrip(LOCAL))
        host = domain.match(text, sign.end()) if size else None
        free = host.end() if host else sign.end()
        if host:
            yield sign.start() - size, host.end()


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the patterns match, by kind and start."""
    spans = [(0, *span) for span in _addresses(text, AT, DOMAIN)]
    spans += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _mention(text: str, start: int, end: int, label: int) -> Mention:
    part = text[start:end]
    digits = _digits(part)
    if label == 0 or label == NONE and not part[0].isdigit():
        address = re.sub(r" ?[(\[]at[)\]] ?", "@", part.lower())
        return Mention(start, end, label, re.sub(r" ?[(\[]dot[)\]] ?", ".", address), "address" + "@" * ("@" in part))
    if label == 1:  # not the shape of a number with as many digits and points
        return Mention(start, end, label, digits[-10:], "ip")
    marks = "".join(c for c in "+(.-/ " if c in part)
    return Mention(start, end, label, digits[-10:], f"{len(digits)}{marks}{'L' * (len(digits) > 15 and luhn(digits))}")


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[Mention]:
    """Strict matches and loose mentions beside them, in text order."""
    found = [_mention(text, start, end, kind) for kind, start, end in spans]
    taken = sorted((m.start, m.end) for m in found)
    loose = [m.span() for m in LOOSE_NUMBER.finditer(text)
             if m.end() - m.start() >= 8 and 8 <= len(_digits(m[0])) <= 19]
    if "at" in text or "AT" in text:
        loose += _addresses(text, LOOSE_AT, LOOSE_DOMAIN)
    i = 0
    for start, end in sorted(loose):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if i == len(taken) or taken[i][0] >= end:
            found.append(_mention(text, start, end, NONE))
    return sorted(found)


def links(found: list[Mention]) -> list[tuple[int, int, int]]:
    """Pairs of mentions that share potentials: 0 for neighbours, 1 for one and
    the last before it with the same key."""
    out, last = [(i, i + 1, 0) for i in range(len(found) - 1)], {}
    for i, m in enumerate(found):
        if m.key in last:
            out.append((last[m.key], i, 1))
        last[m.key] = i
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    for batch in batches:
        for value in batch["text"]:
            text = value.as_py() or ""
            found = mentions(text, strict_spans(text))
            seen.update(("shape", m.shape, m.label, 0) for m in found)
            for a, b, kind in links(found):
                # Agreement of repeats is learned from repeats in the same form.
                if kind == 0 or found[a].shape == found[b].shape:
                    seen[f"link{kind}", "", found[a].label, found[b].label] += 1
    yield pa.RecordBatch.from_pylist([{"what": w, "shape": s, "a": a, "b": b, "n": n}
                                      for (w, s, a, b), n in seen.items()],
                                     schema=pa.schema([("what", pa.string()), ("shape", pa.string()), ("a", pa.int32()),
                                                       ("b", pa.int32()), ("n", pa.int64())]))


class Potentials(NamedTuple):
    shapes: dict[str, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]


def learn(docs: DataFrame) -> Potentials:
    """Potentials from the patterns' labels in all of ``docs``. A shape is a
    number of digits and a set of marks, so there are few, whatever the size."""
    rows = docs.select("text").mapInArrow(_count, "what string, shape string, a int, b int, n long").groupBy(
        "what", "shape", "a", "b").agg(F.sum("n").alias("n")).collect()
    shapes: dict[str, np.ndarray] = {}
    pairs = np.full((2, NONE + 1, NONE + 1), 0.1)
    pairs[1] += 100 * np.eye(NONE + 1)  # repeats agree until counts say otherwise
    for r in rows:
        if r.what == "shape":
            shapes.setdefault(r.shape, np.zeros(NONE + 1))[r.a] += r.n
        else:
            pairs[int(r.what[-1]), r.a, r.b] += r.n
    chance = pairs / pairs.sum(axis=2, keepdims=True)
    neighbour = chance[0] / (pairs[0].sum(axis=0) / pairs[0].sum())
    same = chance[1] * (1 - DIFFER) + DIFFER / (NONE + 1)
    return Potentials({s: (1 - MISSED) * n / n.sum() + MISSED / (NONE + 1) for s, n in shapes.items()},
                      (np.clip(neighbour, 0.5, 2), same))


def beliefs(found: list[Mention], model: Potentials) -> np.ndarray:
    """The probability of each label for each mention, after loopy message
    passing. What the patterns say is strong evidence, but not certain."""
    size = NONE + 1
    unknown = np.full(size, MISSED / size) + (1 - MISSED) * np.eye(size)[NONE]
    matched = np.full((size, size), FALSE / size) + (1 - FALSE) * np.eye(size)
    own = np.log(np.array([matched[m.label] if m.label != NONE else model.shapes.get(m.shape, unknown)
                           for m in found]) + 1e-9)
    edges = [(a, b, model.links[k]) for a, b, k in links(found)]
    edges += [(b, a, table.T) for a, b, table in edges]
    half = len(edges) // 2
    source, target = (np.array([e[i] for e in edges], dtype=np.int64) for i in (0, 1))
    tables = np.array([e[2] for e in edges]).reshape(-1, size, size)
    back = np.roll(np.arange(len(edges)), half)  # the same link the other way
    messages = np.zeros((len(edges), size))
    for _ in range(ROUNDS if edges else 0):  # a lone mention has only its shape
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        new = np.log(np.einsum("ei,eij->ej", sent, tables) + 1e-12)
        messages = (messages + new - new.max(axis=1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, target, messages)
    chance = np.exp(belief - belief.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def find_spans(text: str, model: Potentials) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], list[float]]:
    """The strict spans of a text, all spans, and the probability of each."""
    strict = strict_spans(text)
    found = mentions(text, strict)
    if not found:
        return [], [], []
    chances = beliefs(found, model)
    judged = sorted((m.label if m.label != NONE else int(best), m.start, m.end, float(chance[m.label if m.label != NONE else best]))
                    for m, chance, best in zip(found, chances, chances.argmax(axis=1)) if m.label != NONE or best != NONE)
    return strict, [span[:3] for span in judged], [span[3] for span in judged]


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``strict`` and ``spans`` of each row: arrays of kind, start
    and end in code points, end exclusive, by kind and start; and
    ``probabilities``, how likely each of the spans is personal data of its
    kind. Null and empty texts have none."""
    model = learn(docs)

    def find(text: str | None) -> dict:
        strict, spans, probabilities = find_spans(text or "", model)
        return {"probabilities": probabilities} | {
            name: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found]
            for name, found in (("strict", strict), ("spans", spans))}

    span = "array<struct<kind:string,start:int,end:int>>"
    both = column_function(lambda: find, f"struct<strict:{span},spans:{span},probabilities:array<double>>")("text")
    return docs.select("doc_id", both.alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = personal_data(documents(spark, data_dir, "doc_id", "text"))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(strict, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("strict"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"),
                        F.transform("probabilities", lambda p: F.round(p, 4)).alias("probabilities"))
