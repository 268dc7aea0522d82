"""Merkle manifest of a dataset: a digest for every row, one root for the whole
table, and for every row the witness that proves it is part of that root.

The rows of a group are the leaves of a tree in which every ``FANOUT``
consecutive nodes share a parent; the trees' roots are the leaves of one more
tree.  Witnesses grow while nodes are appended from left to right: a node joins the
open run of its level, and once that run closes, every witness below it gains
the digests of its siblings there, and their parent is appended one level up.

Spark builds a tree in aligned blocks of ``BLOCK`` leaves, each appended by a task of
its own.  The blocks' roots are then appended in the same way, so a tree of any
size takes a few rounds, and a row's witness is that of its block's root, put
after its own.  Appending rows to a table later leaves the digests of all full
blocks as they are.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkeda.operators.quantiles import broadcast_if_small
from sparkeda.operators.ranking import positions
from sparkeda.sources.workspace import run_dir

FANOUT = 8
HEIGHT = 3
BLOCK = FANOUT**HEIGHT

_NODES = "tree string, place bigint, size bigint, digest string"
_WITNESS = "array<struct<before: string, after: string>>"
_STEP = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class OpenTree:
    """A tree that nodes are appended to; a witness lists, level by level, the
    digests before and after its node's ancestor in the run they share."""

    def __init__(self, fanout: int = FANOUT) -> None:
        self.fanout = fanout
        self.runs: list[list[tuple[str, list[list]]]] = []

    def append(self, digest: str, witnesses: list[list], level: int = 0) -> None:
        """Add a node; ``witnesses`` are those of the leaves below it."""
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, witnesses))
        if len(self.runs[level]) == self.fanout:
            self.close(level)

    def close(self, level: int) -> None:
        """Give the open run of a level its parent."""
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for place, (_, below) in enumerate(run):
            step = {"before": "".join(digests[:place]), "after": "".join(digests[place + 1 :])}
            for witness in below:
                witness.append(step)
        self.append(_digest(digests), [w for _, below in run for w in below], level + 1)

    def finish(self, height: int | None) -> str:
        """Close the open runs up to ``height``, or up to the level that holds a
        single node, and return the digest on top."""
        level = 0
        while level != height and (height is not None or level + 1 < len(self.runs) or len(self.runs[level]) > 1):
            if self.runs[level]:
                self.close(level)
            level += 1
        return self.runs[level][0][0]


def _grown(nodes: pa.Table) -> tuple[str, list[int], list[list]]:
    """Root, row order and witnesses of one block of a tree."""
    places = nodes.column("place").to_pylist()
    digests, size = nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py()
    order = sorted(range(len(places)), key=places.__getitem__)
    tree, witnesses = OpenTree(), [[] for _ in order]
    for row, witness in zip(order, witnesses):
        tree.append(digests[row], [witness])
    # A last block that is not full grows as high as the blocks before it.
    return tree.finish(HEIGHT if size > BLOCK else None), order, witnesses


def _block_root(nodes: pa.Table) -> pa.Table:
    root, _, _ = _grown(nodes)
    tree, place, size = (nodes.column(n)[0].as_py() for n in ("tree", "place", "size"))
    return pa.table({"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "digest": [root]})


def _levels(nodes: DataFrame, largest: int, folder: str) -> list[DataFrame]:
    """The nodes, their blocks' roots, those blocks' roots and so on, up to one
    node a tree; ``largest`` is the size of the largest tree."""
    levels = [nodes]
    while len(levels) == 1 or largest > 1:
        blocks = levels[-1].select("tree", "place", "size", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK))
        blocks.applyInArrow(_block_root, _NODES).write.parquet(f"{folder}/level-{len(levels)}")
        levels.append(nodes.sparkSession.read.parquet(f"{folder}/level-{len(levels)}"))
        largest = -(-largest // BLOCK)
    return levels


def _extended(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Give each node its witness: that of its own block, then its block root's from
    ``above``, whose other columns it takes over."""
    taken = [f for f in above.schema if f.name not in ("tree", "place", "witness")]

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        _, order, witnesses = _grown(nodes)
        later, found = above.column("witness")[0].as_py(), [None] * len(order)
        for row, witness in zip(order, witnesses):
            found[row] = witness + later
        for f in taken:
            nodes = nodes.append_column(f.name, pa.array([above.column(f.name)[0].as_py()] * len(order), pa.string()))
        return nodes.append_column("witness", pa.array(found, _STEP))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in [*nodes.schema, *taken])
    below = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK))
    return below.cogroup(above.groupBy("tree", "place")).applyInArrow(extend, f"{schema}, witness {_WITNESS}")


def _witnessed(levels: list[DataFrame], tops: DataFrame, folder: str) -> DataFrame:
    """Witnesses of the lowest level, from those that ``tops`` holds for the highest."""
    for level in range(len(levels) - 2, 0, -1):
        _extended(levels[level].select("tree", "place", "size", "digest"), tops).drop("size", "digest").write.parquet(f"{folder}/witnesses-{level}")
        tops = levels[0].sparkSession.read.parquet(f"{folder}/witnesses-{level}")
    return _extended(levels[0], tops)


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text,
    or ``-`` where it is null, so that no two different rows give the same input."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def witness_digest(witness: str = "witness") -> Column:
    """SHA-256 of all sibling digests of a witness, from the leaf up."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s.before, s.after)), "").cast("binary"), 256)


def folded_root(leaf: str | Column, witness: str = "witness") -> Column:
    """The root that a leaf's digest and its witness lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after).cast("binary"), 256))


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add to every row ``subroot`` (the root of its group's tree), ``root`` (that of
    all groups) and ``witness`` (see :func:`folded_root`).

    The leaves of a group ascend by ``order``, nulls first and equal ones by their
    digests; groups ascend by their text's bytes, null first.  ``leaf`` holds the
    rows' digests, never null.  All other columns pass, columns of the three new
    names are replaced, and an empty table gives an empty one.  ``leaves`` should be
    narrow: it is sorted and stored.
    """
    spark, folder = leaves.sparkSession, run_dir(leaves.sparkSession, "manifest")
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]
    # Own names inside, so that no column of the table clashes.
    inner = {c: f"c{i}" for i, c in enumerate(kept)}
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows = leaves.select(tree.alias("tree"), F.col(leaf).alias("digest"), *[F.col(c).alias(n) for c, n in inner.items()])
    rows.write.parquet(f"{folder}/leaves")
    rows = spark.read.parquet(f"{folder}/leaves")
    sizes = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    sizes.write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    trees, largest = sizes.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    placed = positions(rows, [F.col(inner[order]).asc_nulls_first(), F.col("digest")], "place", within=["tree"])
    placed = placed.withColumn("place", F.col("place") - 1).join(broadcast_if_small(sizes), "tree")
    carried = "".join(f", {n} {rows.schema[n].dataType.simpleString()}" for n in inner.values())
    nodes = placed.select("tree", "place", "size", "digest", *inner.values())

    levels = _levels(nodes, largest, f"{folder}/rows")
    ranked = positions(levels[-1].select("tree", "digest"), [F.col("tree")], "place").select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(trees).cast("bigint").alias("size"), "digest", F.col("tree").alias("member")
    )
    over = _levels(ranked, trees, f"{folder}/groups")
    top = over[-1].select("tree", "place", F.col("digest").alias("root"), F.array().cast(_WITNESS).alias("witness"))
    _witnessed(over, top, f"{folder}/groups").select(
        F.col("member").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"), "root", "witness"
    ).write.parquet(f"{folder}/subroots")
    found = _witnessed(levels, spark.read.parquet(f"{folder}/subroots"), f"{folder}/rows")
    return found.select(*[F.col(n).alias(c) for c, n in inner.items()], "subroot", "root", "witness")
