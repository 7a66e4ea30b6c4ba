"""Proofs of a dataset manifest against a plain tree."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root over some nodes, and for each the digests beside its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, n in zip(paths, at):
            first = n - n % 2
            path.append(("".join(nodes[first:n]), "".join(nodes[n + 1:first + 2])))
        nodes, at = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [n // 2 for n in at]
    return nodes[0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(doc):
    return digest(*[field(doc[c]) for c in manifest.FIELDS])


def plain_proofs(docs):
    trees = {}
    for doc in docs:
        trees.setdefault(doc["lang"], []).append(doc)
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    for tree in trees.values():
        tree.sort(key=lambda d: (d["doc_id"] is not None, d["doc_id"] or 0, leaf(d)))
    lower = {name: climb([leaf(d) for d in trees[name]]) for name in names}
    root, upper = climb([lower[name][0] for name in names])
    return sorted((repr(d["doc_id"]), leaf(d), lower[name][0], root, path + above)
                  for name, above in zip(names, upper) for d, path in zip(trees[name], lower[name][1]))


def rows_of(proofs):
    return sorted((repr(r.doc_id), r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in proofs.collect())


@pytest.mark.parametrize("height", [2, 13])
def test_proofs_equal_those_of_a_plain_tree(spark, corpus, odd_rows, height):
    langs = [None, "", "de", "en", "en", "en", "é"]
    rows = odd_rows + [(i, f"text {i}") for i in range(10, 80)]
    lang = F.element_at(F.array(*[F.lit(x) for x in langs]), F.pmod(F.hash("doc_id", "text"), F.lit(7)) + 1)
    docs = corpus(rows).withColumn("lang", lang)
    plain = plain_proofs([r.asDict() for r in docs.collect()])
    made = manifest.Manifest(manifest.document_leaves(docs), "doc_id", height)
    proofs = made.proofs()
    assert rows_of(proofs) == plain
    assert proofs.where(manifest.fold(F.col("leaf"), F.col("proof")) == F.col("root")).count() == len(rows)
    assert proofs.where(manifest.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count() == 0
    some = made.proofs(F.col("doc_id") % 7 == 3)  # they need nodes that other leaves make
    assert rows_of(some) == [p for p in plain if p[0] != "None" and int(p[0]) % 7 == 3]


def test_small_manifests(spark, corpus):
    assert manifest.Manifest(manifest.document_leaves(corpus([])), "doc_id").proofs().count() == 0
    single = manifest.Manifest(manifest.document_leaves(corpus([(1, "x")])), "doc_id").proofs().collect()
    assert [(r.leaf == r.subroot == r.root, r.proof) for r in single] == [(True, [])]


def test_missing_nodes_are_the_fewest():
    rng = random.Random(9)
    for _ in range(300):
        size = rng.randint(1, 40)
        held = rng.sample(range(size), rng.randint(1, size))
        leaves = [digest(str(i)) for i in range(size)]
        root, paths = climb(list(leaves))
        levels, count = [leaves], size
        while len(levels[-1]) > 1:
            last = levels[-1]
            levels.append([digest(*last[i:i + 2]) for i in range(0, len(last), 2)])
        wanted = list(manifest.missing_nodes(held, size))
        assert len(wanted) == len(set(wanted))
        for level, n in wanted:  # no held leaf is below it
            assert not any(h >> level == n for h in held)
        got, steps = manifest.expand({h: leaves[h] for h in held}, count, {(a, n): levels[a][n] for a, n in wanted})
        assert got == root and [list(p) for p in zip(*steps)] == ([paths[h] for h in held] if steps else [])
