"""A Merkle manifest of a dataset: one digest that stands for all documents,
and short proofs that a document belongs to it.

Every document is a leaf. The leaves of a language, in order of their ids, form
a tree, and the roots of these trees, in order of the languages, form another,
whose root stands for the dataset. Proofs are made many at a time: a partition
of leaves works out which nodes its proofs need beyond those that follow from
its own leaves, fetches each of them once, derives the shared interior nodes
and expands the proof of each document from these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from tessera.llm.text import column_function, staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 2  # nodes that make the next one
HEIGHT = 13  # levels that one partition of leaves spans
TOP = "root"  # the tree over the roots of all others
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a document's fields as lowercase hex. Each field is its
    length in UTF-8, a colon and its value, so no two documents read alike;
    null is a hyphen."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It is the dataset's root
    only if the leaf is that of the document which the proof was made for."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """The digests that a proof holds, one after the other, from the leaf up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def missing_nodes(held: Sequence[int], size: int, width: int = WIDTH) -> Iterator[tuple[int, int]]:
    """Level and index of the fewest nodes that complete the proofs of the held
    leaves in a tree of ``size`` leaves: those beside a node on the way up that
    do not follow from held leaves."""
    level, nodes = 0, set(held)
    while size > 1:
        above = {n // width for n in nodes}
        for run in sorted(above):
            for n in range(run * width, min(run * width + width, size)):
                if n not in nodes:
                    yield level, n
        level, nodes, size = level + 1, above, -(-size // width)


def parents(nodes: dict[int, str], width: int = WIDTH) -> dict[int, str]:
    """The nodes of the next level, from all nodes in their runs."""
    runs: dict[int, list[str]] = {}
    for n in sorted(nodes):
        runs.setdefault(n // width, []).append(nodes[n])
    return {run: sha256("".join(parts).encode()).hexdigest() for run, parts in runs.items()}


def expand(leaves: dict[int, str], size: int, fetched: dict[tuple[int, int], str],
           width: int = WIDTH) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a tree, and for each level the digests before and after the
    node on the way up from each leaf."""
    level, nodes, at, steps = 0, dict(leaves), list(leaves), []
    beside: dict[int, dict[int, str]] = {}
    for (of_level, n), digest in fetched.items():
        beside.setdefault(of_level, {})[n] = digest
    while size > 1:
        nodes |= beside.get(level, {})
        get = nodes.get
        around = {n: ("".join(get(m, "") for m in range(n - n % width, n)),
                      "".join(get(m, "") for m in range(n + 1, n - n % width + width))) for n in set(at)}
        steps.append([around[n] for n in at])
        level, nodes, at, size = level + 1, parents(nodes, width), [n // width for n in at], -(-size // width)
    return next(iter(nodes.values())), steps


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` and its ``size``.

    They are sorted over all partitions, and each part of a tree starts after
    the parts before it, so no tree gathers in one task.
    """
    keys = ["tree", *order]
    ranked = staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "row", F.monotonically_increasing_id()), "manifest-order")  # the partition is in the upper bits
    part = F.shiftright("row", 33).alias("part")
    parts = ranked.groupBy("tree", part).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("rows").over(tree).alias("size"))
    return ranked.withColumn("part", part).join(parts, ["tree", "part"]).withColumn(
        "position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _inner_nodes(height: int) -> Callable[[pa.Table], pa.Table]:
    """All nodes over a run of nodes, up to the level that the run spans whole."""
    def over(rows: pa.Table) -> pa.Table:
        tree, level, size = (rows[c][0].as_py() for c in ("tree", "level", "size"))
        nodes = {n: d.hex() for n, d in zip(rows["position"].to_pylist(), rows["digest"].to_pylist())}
        out = []
        for _ in range(height):
            if size == 1:
                break
            level, nodes, size = level + 1, parents(nodes), -(-size // WIDTH)
            out += [(tree, level, n, size, bytes.fromhex(d)) for n, d in nodes.items()]
        columns = list(zip(*out)) or [()] * 5
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.table([pa.array(c, type=t) for c, t in zip(columns, types)],
                        names=["tree", "level", "position", "size", "digest"])
    return over


NODES = "tree string, level int, position long, size long, digest binary"


def _all_nodes(leaves: DataFrame, height: int) -> DataFrame:
    """The nodes over the leaves of all trees (tree, position, size, digest)."""
    rows = leaves.select("tree", F.lit(0).alias("level"), "position", "size", "digest")
    tiers, top = [], 0
    while True:
        runs = rows.groupBy("tree", F.expr(f"position div {WIDTH ** height}").alias("run"))
        tiers.append(staged(runs.applyInArrow(_inner_nodes(height), NODES), "manifest-nodes"))
        top += height
        rows = tiers[-1].where((F.col("level") == top) & (F.col("size") > 1))
        if rows.isEmpty():
            break
    nodes = tiers[0]
    for tier in tiers[1:]:
        nodes = nodes.unionByName(tier)
    return nodes


class Manifest:
    """The trees over ``leaves``: one row per document with ``tree``, which
    names its tree, its ``digest`` and any columns to carry along.

    Documents of a tree are ordered by ``order``, nulls first, and then by
    digest, trees by name in UTF-8. Every row is a leaf, repeated rows
    included. An empty dataset has no root. Intermediate tables are written to
    the shared folder, so a lost executor costs no more than the running step.
    A task works on 2 to the ``height`` leaves at a time.
    """

    def __init__(self, leaves: DataFrame, order: str, height: int = HEIGHT):
        self.run = F.expr(f"position div {WIDTH ** height}")
        self.carried = [c for c in leaves.columns if c not in ("tree", "digest")]
        lower = staged(_numbered(leaves, order, "digest"), "manifest-leaves")
        nodes = _all_nodes(lower, height)
        single = lower.where("size = 1").select("tree", "digest")
        roots = nodes.where("size = 1").select("tree", "digest").unionByName(single)
        upper = _numbered(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"), "name")
        self.upper = staged(upper, "manifest-roots")
        self.leaves = lower
        self.nodes = nodes.unionByName(_all_nodes(self.upper, height))

    def proofs(self, chosen: Column | None = None) -> DataFrame:
        """For every leaf, or the ``chosen`` ones: the carried columns, ``leaf``,
        ``subroot`` (the root of its tree), ``root`` and ``proof``, the digests
        before and after each node on the way from the leaf to the root."""
        places = self.upper.select(F.col("name").alias("tree"), F.col("position").alias("place"),
                                   F.col("size").alias("trees"))
        leaves = self.leaves if chosen is None else self.leaves.where(chosen)
        leaves = leaves.withColumn("run", self.run)
        runs = leaves.groupBy("tree", "run").agg(
            F.max("size").alias("size"), F.collect_list("position").alias("held")).join(places, "tree")
        wanted = staged(runs.select("tree", "run", "size", "place", "trees", F.explode(_wanted(F.struct(
            "tree", "size", "held", "place", "trees"))).alias("n")).select(
            "tree", "run", "place", "trees", "n.*"), "manifest-requests")
        least = wanted.agg(F.min("level")).first()[0]
        nodes = self.nodes.where(F.col("level") >= (least or 0))
        if least == 0:
            nodes = nodes.unionByName(self.leaves.unionByName(self.upper, True).select(
                "tree", F.lit(0).alias("level"), "position", "size", "digest"))
        nodes = nodes.select(F.col("tree").alias("of_tree"), "level", F.col("position").alias("node"), "digest")
        # A request without a node only says where the tree stands among the others.
        fetched = wanted.join(nodes, ["of_tree", "level", "node"], "left").select(
            "tree", "run", "place", "trees", "of_tree", "level", "node", "digest")
        schema = StructType([self.leaves.schema[c] for c in self.carried]
                            + _parse_datatype_string(f"leaf string, subroot string, root string, proof {PROOF}").fields)
        return leaves.groupBy("tree", "run").cogroup(fetched.groupBy("tree", "run")).applyInArrow(
            _expander(self.carried), schema)


def _wanted(run: Column) -> Column:
    """The nodes that a run of leaves has to fetch, from its tree and from the
    one above."""
    def of_run(row: dict) -> list[dict]:
        own = missing_nodes(row["held"], row["size"])
        above = missing_nodes([row["place"]], row["trees"])
        return [{"of_tree": tree, "level": level, "node": n}
                for tree, found in ((row["tree"], own), (TOP, above), (None, [(None, None)])) for level, n in found]

    return column_function(lambda: of_run, "array<struct<of_tree:string,level:int,node:long>>")(run)


def _expander(carried: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Makes the proofs of a run of leaves from the nodes fetched for it."""
    def run(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        size, place, trees = leaves["size"][0].as_py(), fetched["place"][0].as_py(), fetched["trees"][0].as_py()
        inside: dict[tuple[int, int], str] = {}
        above: dict[tuple[int, int], str] = {}
        for row in fetched.select(["of_tree", "level", "node", "digest"]).to_pylist():
            if row["of_tree"] is not None:
                (above if row["of_tree"] == TOP else inside)[row["level"], row["node"]] = row["digest"].hex()
        digests = [d.hex() for d in leaves["digest"].to_pylist()]
        subroot, steps = expand(dict(zip(leaves["position"].to_pylist(), digests)), size, inside)
        root, last = expand({place: subroot}, trees, above)
        count = len(digests)
        steps += [step * count for step in last]
        flat = list(chain.from_iterable(zip(*steps)))
        proof = pa.ListArray.from_arrays(
            pa.array(range(0, count * len(steps) + 1, len(steps)) if steps else [0] * (count + 1), type=pa.int32()),
            pa.StructArray.from_arrays([pa.array([s[i] for s in flat], type=pa.string()) for i in (0, 1)],
                                       ["before", "after"]))
        return pa.table([*(leaves[c] for c in carried), pa.array(digests), pa.array([subroot] * count),
                         pa.array([root] * count), proof], names=[*carried, "leaf", "subroot", "root", "proof"])
    return run


def document_leaves(docs: DataFrame, *more: Column) -> DataFrame:
    """The leaves of ``docs`` (doc_id, source, lang, n_chars, text) in trees by
    language, null first, with ``doc_id`` and ``more`` columns to carry along."""
    name = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    return docs.select(name.alias("tree"), F.unhex(leaf_digest([docs[c] for c in FIELDS])).alias("digest"),
                       "doc_id", *more)
