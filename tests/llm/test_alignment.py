"""Aligned tokens against a plain version that adds up decoded bytes."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tessera.llm import alignment


@pytest.fixture(scope="module")
def files():
    return alignment.read_tokenizers(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def plain(files):
    both = alignment.Aligner(*files)

    def ends(tokens):
        out, at = [], 0
        for token in tokens:
            at += len(token)
            out.append(at)
        return out

    def align(text):
        """Groups of one text as (byte after it, ids, ids), or none."""
        a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
        tokens = [both.a_bytes[i] for i in a], [both.b_bytes[i] for i in b]
        if not text or any(b"".join(side) != b" " + text.encode() for side in tokens):
            return []
        a_ends, b_ends = map(ends, tokens)
        groups, i, k = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            j, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append((end, a[i:j], b[k:m]))
            i, k = j, m
        return groups
    return align


def test_groups_and_links_equal_the_plain_version(spark, corpus, odd_rows, files, plain):
    rng = random.Random(8)
    parts = ["the", " ", "  ", "\n", "\t ", "é", "中文", "𝄞", "🙂", "á", "<s>", "<0x41>", "<|endoftext|>", "don't", "12.5", " ",
             "\x00", ".", "word", " and", "▁"]
    texts = ["".join(rng.choices(parts[:-1], k=rng.randint(1, 30))) for _ in range(300)] + ["a▁b", "a ▁", " ", "a ", " a", "\n a"]
    rows = [r for r in odd_rows if r[0] not in (7, 8)] + [(100 + i, t) for i, t in enumerate(texts)] + [(7, "word " * 3000)]
    docs = corpus(rows)
    expected = sorted((repr(i), plain(t or "")) for i, t in rows)
    spans = alignment.aligned_spans(docs, *files).collect()
    assert sorted((repr(r.doc_id), [(g.stop, g.a, g.b) for g in r.groups]) for r in spans) == expected
    linked = alignment.linked_tokens(docs, *files).persist()
    digests = {(repr(r.doc_id), r.n_a, r.n_b, r.n_groups, r.groups_sha256) for r in linked.collect()}
    assert digests == {(i, sum(len(a) for _, a, _ in g), sum(len(b) for _, _, b in g), len(g), hashlib.sha256(";".join(
        f"{','.join(map(str, a))}|{','.join(map(str, b))}" for _, a, b in g).encode()).hexdigest() if g else "")
        for i, g in expected}
    counts = alignment.link_counts(linked)
    links = Counter((a[-1], b[-1]) for _, groups in expected for _, a, b in groups)
    assert {(r.a, r.b): r["count"] for r in counts.collect()} == links
    best = {}
    for (_, b), n in links.items():
        best[b] = max(best.get(b, 0), n)
    got = linked.select("doc_id", alignment.link_strength(counts)("links").alias("s")).select("doc_id", "s.*").collect()
    assert sorted((repr(r.doc_id), r.n_best, r.count_sum) for r in got) == sorted(
        (i, sum(links[a[-1], b[-1]] == best[b[-1]] for _, a, b in g), sum(links[a[-1], b[-1]] for _, a, b in g))
        for i, g in expected)


def test_an_empty_table(spark, corpus, files):
    linked = alignment.linked_tokens(corpus([]), *files)
    strength = alignment.link_strength(alignment.link_counts(linked))
    assert linked.select(strength("links")).count() == 0 and alignment.aligned_spans(corpus([]), *files).count() == 0


def test_long_texts_are_counted_in_short_pieces(spark, corpus, files):
    linked = alignment.linked_tokens(corpus([(1, "word, " * 5000), (2, "a b"), (3, None)]), *files).persist()
    pieces = [bytes(r.links) for r in alignment.link_pieces(linked).collect()]
    assert max(map(len, pieces)) <= alignment.LINKS_PIECE and all(len(p) % 8 == 0 for p in pieces)
    assert sum(map(len, pieces)) == sum(len(r.links) for r in linked.collect())
