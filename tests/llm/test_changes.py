"""Batches that come again, shards of a mix, and token totals over time."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import exact, mixing, pii, token_counts, toxicity


def test_an_indexed_document_stays_when_it_comes_with_a_longer_copy(spark, corpus, scratch):
    path = f"{scratch}/index"
    exact.exact_duplicates(corpus([(5, "a b")]), path, 3).collect()
    for _ in range(2):
        got = {(r.doc_id, r.keep_id): r.kept for r in exact.exact_duplicates(corpus([(5, "a b"), (6, "a    b")]), path, 3).collect()}
        assert got == {(5, 5): True, (6, 5): False}
    again = exact.exact_duplicates(corpus([(5, "a b"), (5, "a b"), (7, "a b")]), path, 3).collect()
    assert sorted((r.doc_id, r.kept) for r in again) == [(5, False), (5, True), (7, False)]


def test_a_batch_counts_once_whatever_it_brings(spark, scratch):
    totals = token_counts.TokenTotals(spark, f"{scratch}/totals")
    schema = "source string, lang string, tokenizer string, n_tokens long"
    one, hundred = (token_counts.inserted(spark.createDataFrame([("a", "en", "v", n)], schema)) for n in (1, 100))
    assert totals.totals().isEmpty()
    assert totals.commit("b", one) and not totals.commit("b", hundred)
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v", 1, 1)]


def test_totals_equal_a_dictionary(spark, scratch):
    rng, totals, expected, held = random.Random(4), token_counts.TokenTotals(spark, f"{scratch}/totals"), {}, []
    schema = "source string, lang string, tokenizer string, n_tokens long"
    for batch in range(4):
        new = [(rng.choice(["a", None]), rng.choice(["en", "de"]), "v", rng.choice([None, 3, 50])) for _ in range(6)]
        gone = [held.pop(rng.randrange(len(held))) for _ in range(3)] if held else []
        held += new
        for rows, sign in ((new, 1), (gone, -1)):
            for *key, n in rows:
                documents, tokens = expected.get(tuple(key), (0, 0))
                expected[tuple(key)] = documents + sign, tokens + sign * (n or 0)
        changes = token_counts.inserted(spark.createDataFrame(new, schema)).unionByName(
            token_counts.deleted(spark.createDataFrame(gone, schema)))
        totals.commit(str(batch), changes)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in totals.totals().collect()} == {
        k: v for k, v in expected.items() if v != (0, 0)}


def test_the_draws_decide_what_a_shard_holds(spark, corpus):
    docs = corpus([(i, f"w{i} " * (i % 40 + 1), "abc"[i % 3]) for i in range(300)])
    _, takes = mixing.mixing_plan(docs, block_words=8, shard_blocks=20)
    sources = docs.select("doc_id", "source")
    found = takes.join(sources, "doc_id").groupBy("shard").pivot("source", ["a", "b", "c"]).agg(
        F.count_distinct("slot", "turn")).orderBy("shard").collect()
    sizes = {s: sum(i % 40 + 1 for i in range(300) if "abc"[i % 3] == s) for s in "abc"}
    # Laid out in plain Python: blocks of each source in the mix, then drawn per shard.
    slots = []
    for source, target in mixing.source_targets(sizes).items():
        passes, rest = divmod(round(target), sizes[source])
        slots.append(passes * -(-sizes[source] // 8) + -(-rest // 8))
    order = list(mixing.source_targets(sizes))
    names = [r.source for r in sources.select("source").distinct().orderBy("source").collect()]
    assert len(found) == -(-sum(slots) // 20) > 10
    assert all((r.a or 0) + (r.b or 0) + (r.c or 0) == 20 for r in found[:-1])
    total = {s: sum(r[s] or 0 for r in found) for s in names}
    assert total == dict(zip(order, slots))
    assert len({(r.a, r.b, r.c) for r in found}) > 3  # drawn, not dealt evenly


def test_a_mix_is_written_in_shard_order(spark, corpus, monkeypatch, scratch):
    monkeypatch.setattr(mixing.mixing_plan, "__defaults__", (*mixing.mixing_plan.__defaults__[:3], 8, 20, 17))
    docs = corpus([(i, f"w{i} " * (i % 40 + 1), "ab"[i % 2]) for i in range(200)])
    placed = {}
    for r in mixing.mixed_shards(docs).collect():
        placed.setdefault((r.doc_id, r.text), []).append(tuple(r.place))
    mixing.mix(docs).coalesce(1).write.parquet(f"{scratch}/mix")
    rows = spark.read.parquet(f"{scratch}/mix").collect()
    shards = [{shard for shard, _ in placed[r.doc_id, r.text]} for r in rows]
    at = 0
    for possible in shards:  # each row is of the last shard or a later one
        at = min(s for s in possible if s >= at)
    assert at > 5 and len(rows) == sum(map(len, placed.values()))


@pytest.fixture(scope="module")
def language(corpus):
    """A letter model of made-up sentences with insults."""
    return toxicity.letter_model(corpus([(i, "what a pathetic moron said the man and you idiot took a theme " * 3)
                                         for i in range(50)]))


@pytest.mark.parametrize("text", ["i d i o t.", "i d i o t, and", '"i d i o t"', "(i d i o t)", "i  d  i  o  t", "! d ! o t",
                                  "i.d.i.o.t.", "you i d i o t!", "y o u i d i o t."])
def test_spaced_insults_are_read_in_sentences(language, text):
    assert "idiot" in toxicity.WordReader(language).words(text)


def test_a_spaced_word_is_not_broken_up(language):
    assert "pathetic" in toxicity.WordReader(language).words("p a t h e t i c")


def test_letters_are_counted_after_three_others():
    words = {"idiot": 3, "a": 2, "été": 1, "thethe": 5}
    expected = Counter()
    for word, times in words.items():
        codes = [0, 0, 0, *(ord(c) - 96 if "a" <= c <= "z" else 27 for c in word), 0]
        for i in range(3, len(codes)):
            expected[sum(c * 28 ** k for k, c in enumerate(reversed(codes[i - 3:i + 1])))] += times
    counts = toxicity.letter_counts(words)
    assert {int(at): int(counts[at]) for at in counts.nonzero()[0]} == expected
    assert not toxicity.letter_counts({}).any()


def test_a_worker_scores_a_text_the_same_whatever_it_read_before(spark, corpus, language):
    """Made-up insults, once plain, once with the same words disguised."""
    weights = {"idiot": 2.0, "moron*": 1.0, "moron": 1.5}
    texts = ["you idiot", "a fine day", "you 1d10t, idiot!", "i d i o t and morons", None, "", "a fine day", "you idiot"]
    score = toxicity.toxicity(language, weights, 1.0, -1.0)
    got = [r.s for r in corpus(list(enumerate(texts))).coalesce(1).orderBy("doc_id").select(score("text").alias("s")).collect()]
    reader = toxicity.WordReader(language)
    odds = [toxicity.evidence(reader.words(text), weights) - 1.0 for text in texts]
    assert got == pytest.approx([1 / (1 + math.exp(-o)) for o in odds])
    assert got[0] == got[2] == got[7] > got[1]


def every_reading(word, language):
    """Cost and text of all that a word may stand for, one by one."""
    found = []

    def go(rest, before, state, score, text):
        if not rest:
            found.append((score + (language.letters[state * toxicity.SYMBOLS] if state else 0.0), text))
            return
        char, rest = rest[0], rest[1:]

        def read(code, letter, cost):
            at = state * toxicity.SYMBOLS + code
            go(rest, char, at % toxicity.STATES, score + cost + language.letters[at], text + letter)
        letters = [char] if char.isalpha() else toxicity.LOOK_ALIKES.get(char, "")
        for letter in letters:
            read(ord(letter) - 96, letter, 0.0 if char.isalpha() else toxicity.SUBSTITUTED)
        if char in toxicity.SEPARATORS:
            go(rest, char, state, score + toxicity.SKIPPED, text)
            if state:
                go(rest, char, 0, score + toxicity.BROKEN + language.letters[state * toxicity.SYMBOLS], text + " ")
        elif not char.isalpha():
            go(rest, char, 0, score + toxicity.UNREAD, text + char)
        if char == before:
            go(rest, char, state, score + toxicity.COLLAPSED, text)
    go(word, "", 0, 0.0, "")
    return found


def test_the_decoder_finds_the_best_of_all_readings(language):
    rng = random.Random(6)
    for word in ["1d10t", "m0 r0n", "i-d!ot"] + ["".join(rng.choices("idotmn10! -a", k=6)) for _ in range(150)]:
        readings = every_reading(word, language)
        best = max(score for score, _ in readings)
        read = toxicity.restore(word, language)
        assert any(text == read and math.isclose(score, best, abs_tol=1e-3) for score, text in readings), (word, read)


def test_message_passing_equals_all_labellings():
    """On made-up mentions whose links form a chain, where it is exact."""
    rng, size = np.random.default_rng(3), pii.NONE + 1
    for _ in range(20):
        count = int(rng.integers(1, 5))
        found = [pii.Mention(10 * i, 10 * i + 5, int(rng.choice([pii.NONE, 1, 3])), f"key{i}", "ab"[i % 2]) for i in range(count)]
        model = pii.Potentials({"a": rng.dirichlet(np.ones(size))}, (rng.uniform(0.5, 2, (size, size)), np.eye(size)))
        evidence = []
        for m in found:
            sure, weight = (m.label, pii.FALSE) if m.label != pii.NONE else (pii.NONE, pii.MISSED)
            known = m.label == pii.NONE and m.shape in model.shapes
            evidence.append(model.shapes[m.shape] if known else np.full(size, weight / size) + (1 - weight) * np.eye(size)[sure])
        expected = np.zeros((count, size))
        for labels in product(range(size), repeat=count):
            chance = math.prod(e[x] for e, x in zip(evidence, labels)) * math.prod(
                model.links[0][a, b] for a, b in zip(labels, labels[1:]))
            for i, x in enumerate(labels):
                expected[i, x] += chance
        expected /= expected.sum(axis=1, keepdims=True)
        assert np.allclose(pii.beliefs(found, model), expected, atol=0.02)


def test_a_repeated_number_is_likelier_than_one_among_codes(spark, corpus):
    """With made-up numbers: addresses that come twice, part numbers, and an
    address-like version among part numbers."""
    rows = [(i, "Host 10.12.1.9 and again 10.12.1.9") for i in range(30)]
    rows += [(100 + i, f"Part 555-12{i}-77{i}, part 555-33{i}-88{i}") for i in range(10, 40)]
    rows.append((200, "Part 555-1211-7711, release 4.1.2.9, part 555-3311-8811"))
    got = {r.doc_id: r for r in pii.personal_data(corpus(rows)).collect()}
    assert len(got[0].spans) == len(got[0].probabilities) == 2 and got[110].spans == []
    assert len(got[200].spans) == 1
    assert 1 - got[200].probabilities[0] > 0.02 > 100 * (1 - min(got[0].probabilities))
