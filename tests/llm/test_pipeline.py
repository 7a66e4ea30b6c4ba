"""The whole pipeline over a small made-up table."""

import random

import corpus_pipeline


def sentences(rng, n):
    """Made-up text that no other document shares."""
    words = "the council met and agreed to repair an old bridge before winter comes while people waited near river".split()
    return " ".join(f"{rng.choice(words)}{rng.randrange(1000)}" for _ in range(n))


def test_stages_take_effect(spark, corpus, odd_rows, scratch):
    rng = random.Random(3)
    clean = [(100 + i, sentences(rng, 60), "ab"[i % 2]) for i in range(12)]
    copied = clean[0][1]
    rows = odd_rows + clean + [(200, copied.replace(" ", "  "), "a"), (201, "far too short", "a")]
    docs = corpus(rows)
    kept = corpus_pipeline.keep_good(spark, docs, scratch)
    assert kept.columns == docs.columns
    good = {r.doc_id for r in kept.collect()}
    assert good >= {100 + i for i in range(12)} | {200} and 201 not in good
    single = corpus_pipeline.drop_copies(spark, kept, scratch)
    assert single.columns == docs.columns
    left = {r.doc_id for r in single.collect()}
    assert 200 in left and 100 not in left  # of equal texts the longest stays

    docs.write.parquet(f"{scratch}/documents.parquet")
    result = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in result} <= left and len({r.doc_id for r in result}) > 6
