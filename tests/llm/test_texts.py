"""Encoding, quality rules, mixing, scores, personal data and token totals."""

import hashlib
import math
import os
import random
import re
from array import array

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import bpe, grading, mixing, pii, quality, token_counts, toxicity


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_encoding_equals_tiktoken(spark, corpus, odd_rows, ranks):
    rng = random.Random(2)
    texts = ["don't <|endoftext|>  x\n\n y", "a" * 3000, " " * 50]
    texts += ["".join(rng.choice("abtheiron ,.é9\n𝄞") for _ in range(rng.randint(1, 200))) for _ in range(300)]
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(texts)]
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks=bpe.merge_replay(ranks).ranks)
    encoded = bpe.encode_documents(corpus(rows), ranks)
    expected = sorted((repr(i), array("I", own.encode_ordinary(t or "")).tobytes()) for i, t in rows)
    assert sorted((repr(r.doc_id), bytes(r.ids)) for r in encoded.collect()) == expected
    decoded = encoded.select("doc_id", bpe.decoder(ranks)("ids").alias("text")).collect()
    assert sorted((repr(r.doc_id), bytes(r.text)) for r in decoded) == sorted(
        (repr(i), (t or "").encode()) for i, t in rows)
    digests = bpe.token_digests(corpus(rows), ranks).collect()
    assert sorted((repr(r.doc_id), bytes(r.ids)) for r in digests) == expected
    assert sorted((repr(r.doc_id), r.decoded_sha256) for r in digests) == sorted(
        (repr(i), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


def test_a_pair_made_by_a_merge_can_come_first():
    """With these made-up ranks, "bc" makes the pair "a"+"bc", which ranks
    before the next "bc" of the word."""
    import base64
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"bcb", b"bc"]
    file = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    own = tiktoken.Encoding("made-up", pat_str=r"\S+|\s+", special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(tokens)})
    for text in ("xabcbc", "bcbcbc", "abcbcabc", "bcabcb"):
        assert array("I", bpe.MergeReplay(file, r"\S+|\s+").encode([text])[0]).tolist() == own.encode_ordinary(text)


def test_quality_measures_by_hand():
    text = "x y z u v\nx y z u v\n\n# é $"
    expected = {"n_words": 13, "word_chars": 13, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 10, "base_failed": True}
    measures = quality.Measures(text.encode())
    assert {name: measures[name] for name in expected} == expected
    assert quality.repeated_words(b"a a a a a a".split()) == 6
    assert quality.repeated_words([]) == 0


def test_quality_measures_equal_a_plain_version(spark, corpus):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b", "é", "#", "$", " ", " ", "\n", "\t", "\u00a0"], k=rng.randrange(120)))
             for _ in range(300)]

    def plain(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = text.split("\n")
        doubled = [i for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(doubled), len(repeated),
                len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    judged = corpus(list(enumerate(texts))).select(
        "doc_id", quality.measured_cascade(quality.RULES)("text").alias("q")).select("doc_id", "q.*").collect()
    assert {r.doc_id: tuple(r)[1:-1] for r in judged} == {i: plain(text) for i, text in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in judged)


def test_a_rejected_text_is_not_measured_further():
    measures = quality.Measures(b"few words")
    assert quality.too_short(measures.text, measures)
    assert set(measures) == {"words", "n_words"}


def test_cascade_order_never_changes_a_verdict(spark, corpus, odd_rows):
    clean = "The council met on Tuesday and agreed to repair the old bridge before winter comes."
    docs = corpus(odd_rows + [(20, clean), (21, clean.upper()), (22, clean.replace(" ", " ## ")), (23, clean + " 1" * 99)])
    verdicts = [{(r.doc_id, r.text): r.kept for r in docs.select(
        "doc_id", "text", verdict.alias("kept")).collect()}
        for rules in (quality.RULES, quality.RULES[::-1], quality.order_rules(docs))
        for verdict in (quality.cascade(rules)("text"), quality.measured_cascade(rules)("text")["kept"])]
    assert all(verdict == verdicts[0] for verdict in verdicts)
    kept = quality.good_documents(docs)
    assert [r.doc_id for r in kept.collect()] == [20] and kept.columns == docs.columns
    assert quality.good_documents(corpus([])).count() == 0


def test_targets_share_the_excess():
    assert mixing.source_targets({"b": 10, "a": 1000, None: 1000}, share=1.0) == pytest.approx(
        {"b": 20, "a": 1990 * 5 / 6, None: 1990 / 6})
    assert mixing.source_targets({"a": 0}) == {"a": 0}
    assert mixing.source_targets({}) == {}


def test_permutation_and_draws():
    for size in (1, 2, 3, 100, 1025):
        got = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, -5))
        assert sorted(got.tolist()) == list(range(size))
    draws = list(mixing.shard_draws([10, 0, 95], 20, 1))
    assert [int(d.sum()) for d in draws] == [20] * 5 + [5] and sum(draws).tolist() == [10, 0, 95]


def test_shards_drawn_in_groups_take_each_block_once(spark, corpus, monkeypatch):
    docs = corpus([(i, "w " * (i % 50), "ab"[i % 3 == 0]) for i in range(400)])
    monkeypatch.setattr(mixing, "SHARD_GROUPS", 4)
    _, takes = mixing.mixing_plan(docs, block_words=8, shard_blocks=10)
    words = takes.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum(F.col("last") - F.col("first")).alias("words")).collect()
    sizes = {s: sum(i % 50 for i in range(400) if "ab"[i % 3 == 0] == s) for s in "ab"}
    assert {r.source: r.words for r in words} == {s: round(t) for s, t in mixing.source_targets(sizes).items()}
    shards = {r.shard for r in takes.select("shard").distinct().collect()}
    assert len(shards) > 100 and shards == set(range(len(shards)))


def test_mix_takes_the_targets(spark, corpus, odd_rows):
    rows = [(i, t, None if i == 5 else "ab"[(i or 0) % 2]) for i, t in odd_rows]
    rows += [(i, "w " * (i % 50), "big") for i in range(100, 1500)]
    docs = corpus(rows)
    placed, takes = mixing.mixing_plan(docs)
    assert placed.count() == len(rows)
    both = placed.alias("p").join(takes.drop("size").alias("t"), F.expr(
        "p.doc_id <=> t.doc_id and p.mark = t.mark and p.copy = t.copy"))
    taken = {r.source: r for r in both.selectExpr(
        "source", "target", "last - first as words").groupBy("source").agg({"words": "sum", "target": "max"}).collect()}
    for source, r in taken.items():
        assert r["sum(words)"] == round(r["max(target)"])
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        assert r.n_chars == len(r.text)
        words[r.source] = words.get(r.source, 0) + len(r.text.encode().split())
    assert words == {s: r["sum(words)"] for s, r in taken.items() if r["sum(words)"]} or None in taken
    assert sorted(map(repr, mixing.mix(docs).collect())) == sorted(map(repr, mixed.collect()))
    assert mixing.mix(corpus([])).count() == 0


def test_disguised_words_are_restored(spark, corpus):
    docs = corpus([(i, "the idiot and the stupid moron is worthless scum " * 3) for i in range(50)])
    model = toxicity.letter_model(docs)
    for disguised, word in {"1d10t": "idiot", "i.d.i.o.t": "idiot", "m0r0n": "moron", "$tup1d": "stupid",
                            "idiiiiot": "idiot"}.items():
        assert toxicity.restore(disguised, model) == word
    assert toxicity.WordReader(model).words("What an i d i o t !") >= {"idiot", "what", "an"}


@pytest.fixture(scope="module")
def insults(corpus):
    """A letter model of made-up sentences with insults."""
    return toxicity.letter_model(corpus([(i, "what a moron said the man and you idiot took a good book " * 3)
                                         for i in range(50)]))


def test_spaced_letters_are_read_as_several_words(insults):
    reader = toxicity.WordReader(insults)
    assert reader.words("what a m o r o n") >= {"what", "a", "moron"}
    assert reader.words("y o u i d i o t") >= {"you", "idiot"}
    assert reader.words("you-idiot") == {"you", "idiot"}


def test_every_kind_of_disguise_is_read(insults):
    reader = toxicity.WordReader(insults)
    for disguised in ("id107", "idioot", "iiddiioott", "!diot", "!idiot", "*diot", "1d10t!"):
        assert "idiot" in reader.words(disguised), disguised
    assert "moron" in reader.words("mmoorroonn")
    assert reader.words("a good book") == {"a", "good", "book"}  # common words stay as they are
    assert "goods" in reader.words("goods")  # and rare ones are not lost to a reading


def test_long_disguised_words_are_read(insults):
    reader = toxicity.WordReader(insults)
    assert reader.words("idi" + "o" * 20_000 + "t") == {"idiot"}
    assert reader.words(" ".join("whatamoronsaidthemanandyouidiottookagoodbook")) >= {
        "what", "moron", "said", "man", "you", "idiot", "took", "good", "book"}


def test_toxicity_learns_from_labels(spark, corpus, odd_rows):
    rng = random.Random(1)
    plain = "the bridge was old and near a river in town".split()
    rows = [(i, " ".join(rng.choices(plain, k=20) + ["moron"] * (i % 4 == 0))) for i in range(400)]
    docs = corpus(rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(0, None)], "doc_id long, toxic int")
    model = toxicity.letter_model(docs)
    learned = toxicity.learn_words(docs, labels, model)
    score = toxicity.toxicity(model, *learned)
    new = corpus(odd_rows + [(900, "You m0r0n by the river"), (901, "the river was near")])
    got = {r.doc_id: r.score for r in new.select("doc_id", score("text").alias("score")).collect()}
    assert got[900] > 0.5 > max(v for k, v in got.items() if k != 900)
    assert toxicity.learn_words(corpus([]), labels, model)[0] == {}


def test_ordinal_grades_follow_ratings(spark, corpus, odd_rows):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["bad", "fair", "good"][i % 3:i % 3 + 1] + ["of", "it"], k=30))) for i in range(300)]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(300)] + [(1, None)], "doc_id long, grade int")
    model = grading.learn_grades(corpus(rows), ratings, 3)
    assert model.thresholds[0] < model.thresholds[1]
    new = corpus(odd_rows + [(900 + i, f"it {w} of {w} of it {w}") for i, w in enumerate(["bad", "fair", "good"])])
    got = {r.doc_id: r.g for r in new.select("doc_id", grading.grader(model, 2).alias("g")).collect()}
    assert got[900].expected_grade < got[901].expected_grade < got[902].expected_grade
    assert got[902].tail > 0.5 > got[901].tail
    even = grading.learn_grades(corpus([]), ratings, 3).reach([], [])
    assert even == pytest.approx([2 / 3, 1 / 3])


# Made-up addresses and numbers.
PRIVATE = ["x@y.example.com", "a@b", "@@a@b.c_d@e.f", "1.2.3.4 300.1.1.1 1.2.3.4.5.6.7.8", "4111 1111-1111 1111",
           "4111111111111112", "+1 (656) 555-6669, +12", "+1 2345678 10.0.0.1", "é +49 30 1234567."]


def test_strict_spans_equal_the_plain_patterns():
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and pii.luhn(d)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15)]
    rng = random.Random(5)
    texts = PRIVATE + ["".join(rng.choice("0123.@a-+ (") for _ in range(60)) for _ in range(2000)]
    for text in texts:
        expected = [(k, *m.span()) for k, (pattern, valid) in enumerate(plain) for m in re.finditer(pattern, text)
                    if valid(m[0], re.sub("[^0-9]", "", m[0]))]
        assert pii.strict_spans(text) == expected, text
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_repeats_in_another_form_are_found(spark, corpus, odd_rows):
    text = ("Call +1 (656) 555-6669. " + "Some words. " * 50 + "Again 656-555-6669, not 656-555-6660. "
            "Write to bob.1@ex.example.com or bob.1 (at) ex.example (dot) com")
    docs = corpus(odd_rows + [(20, text)] + [(100 + i, t) for i, t in enumerate(PRIVATE)])
    got = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in got[20].spans] == [
        ("email", "bob.1@ex.example.com"), ("email", "bob.1 (at) ex.example (dot) com"),
        ("phone", "+1 (656) 555-6669"), ("phone", "656-555-6669")]
    assert all(set(r.strict) <= set(r.spans) for r in got.values())
    assert got[1].spans == got[7].spans == []
    assert pii.personal_data(corpus([])).count() == 0


def test_a_lone_loose_mention_is_known_by_its_shape(spark, corpus):
    """With made-up cards, addresses and numbers."""
    rows = [(i, "Card 4111 1111 1111 1111 from 10.12.123.123") for i in range(20)]
    loose = "Card 4111  1111  1111  1111"
    got = {r.doc_id: r.spans for r in pii.personal_data(corpus(rows + [(50, loose), (51, "Part 555.123.4567")])).collect()}
    assert [(s.kind, loose[s.start:s.end]) for s in got[50]] == [("card", "4111  1111  1111  1111")]
    assert got[51] == []


def test_token_totals(spark, corpus, odd_rows, ranks, scratch):
    counted = token_counts.count_tokens(corpus([(1, "one two"), (2, "three", "b"), (3, None, None)]), ranks, "v1")
    totals = token_counts.TokenTotals(spark, f"{scratch}/totals")

    def now():
        return {(r.source, r.tokenizer): (r.documents, r.tokens) for r in totals.totals().collect()}

    for _ in range(2):  # a batch counts once, however often it is committed
        totals.commit("first", token_counts.inserted(counted))
        assert now() == {("a", "v1"): (1, 2), ("b", "v1"): (1, 1), (None, "v1"): (1, 0)}
    totals.commit("second", token_counts.deleted(counted.where("doc_id = 2")))
    newer = counted.selectExpr("source", "lang", "'v2' as tokenizer", "n_tokens + 1 as n_tokens").where("source = 'a'")
    totals.commit("third", token_counts.revised(counted.where("source = 'a'"), newer))
    assert now() == {("a", "v2"): (1, 3), (None, "v1"): (1, 0)}
    assert math.isclose(sum(t for _, t in now().values()), 3)
