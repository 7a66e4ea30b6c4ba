"""Exact, near and passage deduplication against brute force."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from tessera.llm import exact, passages, simhash
from tessera.llm.components import components
from tessera.llm.text import rows_to_keep

BLANK = dict.fromkeys(map(ord, " \t\n\x0b\x0c\r"))


def grouped(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_exact_verdicts(spark, corpus, odd_rows):
    rows = odd_rows + [(9, "same text"), (10, "sametext "), (11, "same  text ")]
    got = exact.exact_duplicates(corpus(rows)).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(BLANK), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    by_digest = {hashlib.sha256(k.encode()).digest(): v for k, v in groups.items()}
    for r in got:
        members = by_digest[bytes(r.digest)]
        size, no_id, doc_id = min(members)
        assert (r.keep_id, r.group_size) == (None if no_id else doc_id, len(members))
    assert sum(r.kept for r in got) == len(groups)


def test_exact_index_grows_and_repeats(spark, corpus, scratch):
    first, second = corpus([(5, "a b"), (6, "c")]), corpus([(1, "a  b"), (7, "d")])
    path = f"{scratch}/index"
    for _ in range(2):  # the same batch again gives the same verdicts
        got = {r.doc_id: (r.keep_id, r.kept) for r in exact.exact_duplicates(first, path, 3).collect()}
        assert got == {5: (5, True), 6: (6, True)}
    got = {r.doc_id: (r.keep_id, r.kept) for r in exact.exact_duplicates(second, path, 3).collect()}
    assert got == {1: (5, False), 7: (7, True)}


def test_rows_to_keep_keeps_one_of_equal_rows(spark, corpus, odd_rows):
    docs = corpus(odd_rows)
    kept = rows_to_keep(docs, exact.exact_duplicates(docs))
    assert kept.columns == docs.columns
    texts = [(r.text or "").translate(BLANK) for r in kept.collect()]
    assert sorted(texts) == sorted({(t or "").translate(BLANK) for _, t in odd_rows})


def test_exact_on_empty_table(spark, corpus):
    docs = corpus([])
    assert rows_to_keep(docs, exact.exact_duplicates(docs)).count() == 0


@pytest.mark.parametrize("radius, bucket_limit", [(2, 1024), (2, 20), (3, 20), (0, 1024)])
def test_links_connect_what_brute_force_connects(spark, radius, bucket_limit):
    rng = random.Random(radius)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for centre in list(prints)[:2]:
        for _ in range(150):
            near = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                near ^= 1 << bit
            prints.add(near)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    pairs = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius]
    found = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), radius,
                                        bucket_limit).collect()
    assert grouped([(r.a, r.b) for r in found], signed) == grouped(pairs, signed)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (200, 200)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_near_duplicate_groups(spark, corpus, odd_rows):
    rng = random.Random(4)
    base = [rng.choice("the of and to in is was for with".split()) + str(rng.randint(0, 9)) for _ in range(4000)]
    near = base[:2000] + ["changed"] + base[2001:]
    rows = odd_rows + [(20, " ".join(base)), (21, " ".join(near)), (22, " ".join(base).upper()), (23, "other words here")]
    docs = corpus(rows)
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {(t or ""): simhash.fingerprint((t or "").encode()) for _, t in rows}
    pairs = [(a, b) for a, b in combinations(sorted(set(prints.values())), 2)
             if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    root = grouped(pairs, set(prints.values()))
    least = {}
    for doc_id, text in rows:
        if doc_id is not None:
            group = root[prints[text or ""]]
            least[group] = min(least.get(group, doc_id), doc_id)
    assert len(got) == len(rows)
    assert all(r.component_id == least[root[r.fingerprint]] for r in got)
    heads = simhash.group_heads(docs)
    assert heads.columns == docs.columns
    assert sorted(r.doc_id for r in heads.collect()) == sorted(least.values())


def test_groups_follow_the_radius(spark, corpus):
    rng = random.Random(6)
    base = [f"w{rng.randint(0, 99)}" for _ in range(1000)]
    print_of = simhash.fingerprint(" ".join(base).encode())
    near = {}
    for i in range(1000):
        text = " ".join(base[:i] + ["changed"] * (i % 9) + base[i + i % 9:])
        near.setdefault(((simhash.fingerprint(text.encode()) ^ print_of) & (1 << 64) - 1).bit_count(), text)
    docs = corpus([(0, " ".join(base)), (1, near[1]), (3, near[3])])
    for radius, heads in ((3, [0, 0, 0]), (0, [0, 1, 3])):
        got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs, radius=radius).collect()}
        assert [got[i] for i in (0, 1, 3)] == heads


def test_fingerprint_by_hand():
    import xxhash
    words = "a b C d e".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"a b\tC d  e") & (1 << 64) - 1 == expected
    assert simhash.fingerprint(b" \n") == 0


def test_cover_has_every_difference():
    cover = passages.COVER
    assert {(a - b) % passages.PERIOD for a in cover for b in cover} == set(range(passages.PERIOD))


def test_window_hashes_tell_windows_apart():
    words = [b"a", b"b", b"a", b"b", b"b", b"a", b"b"]
    first, _, third, _, _, last = passages.WindowHashes(words).at(np.arange(6), 2)
    assert first == third == last
    assert len(set(passages.WindowHashes(words).at(np.arange(6), 2).tolist())) == 3


def test_repeated_passages(spark, corpus, odd_rows, monkeypatch):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    shared = [rng.choice(words) for _ in range(120)]
    rows = list(odd_rows)
    for doc_id in range(100, 160):
        text = [rng.choice(words) for _ in range(rng.randint(0, 90))]
        start = rng.randint(0, 60)
        text += shared[start:start + rng.randint(40, 60)] + [rng.choice(words) for _ in range(rng.randint(0, 90))]
        rows.append((doc_id, " ".join(text)))
    rows += [(99, rows[-1][1]), (200, rows[-2][1])]
    seen, expected = {}, {}
    for doc_id, text in rows:
        tokens = (text or "").encode().split()
        for i in range(len(tokens) - 49):
            key = tuple(tokens[i:i + 50])
            if doc_id is not None:
                seen[key] = min(seen.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        tokens = (text or "").encode().split()
        gone = set()
        for i in range(len(tokens) - 49):
            if doc_id is not None and seen[tuple(tokens[i:i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        left = b" ".join(t for i, t in enumerate(tokens) if i not in gone)
        expected.setdefault((doc_id, len(tokens), len(gone), hashlib.sha256(left).hexdigest()), []).append(1)
    monkeypatch.setattr(passages, "documents", lambda *a: corpus(rows))
    got = passages.document_passages(spark, "").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(k) for k, v in expected.items() for _ in v)
