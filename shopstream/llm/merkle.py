"""A Merkle manifest of a table: one digest for all of it, and a proof for each row.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of a tree above them. Nodes carry the interval of leaf ranks that they cover.
Levels are worked on in buckets of ``LEVELS``: a stretch of neighbouring nodes
meets in one task, which folds it into the ancestor that covers them. On the way
back each stretch is joined to the ancestor whose interval contains it. The
siblings of a node are what its parent's interval holds besides the node's own.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.tables import stored

LEVELS = 6  # levels of a tree that one task folds
SELF = "*"  # in a proof, the place of the node that is proven

NODE = "tree string, i bigint, size bigint, node string"
PATH = "tree string, i bigint, path string, root string, subroot string"


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in lowercase hex of some values: each ``-`` if NULL, else its length in bytes, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    step = lambda node, siblings: F.sha2(F.replace(siblings, F.lit(SELF), node), 256)
    return F.when(path == "", leaf).otherwise(F.aggregate(F.split(path, "/"), leaf, step))


def siblings(path: Column) -> Column:
    """The digests on a path, level by level and left to right, as one text."""
    return F.translate(path, SELF + "/", "")


def numbered(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``i``, a row's place from 0 within its group, and ``size``, the rows of the group.

    Rows are sorted over all partitions, so a large group spreads over many
    tasks. Only one row per group and partition is summed up, to find how many
    rows of the group lie in the partitions before.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("_at", F.monotonically_increasing_id()), name)  # the partition, and the place in it
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    pieces = placed.groupBy(group, "_part").agg(F.min("_at").alias("from"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = stored(pieces.select(group, "_part", (F.coalesce(before, F.lit(0)) - F.col("from")).alias("_shift"),
                                  F.sum("n").over(whole).alias("size")), f"{name}-pieces")
    return (placed.join(pieces, [group, "_part"]).withColumn("i", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))


def _levels(nodes: list[str], arity: int, alone: bool) -> list[list[tuple[int, int, str]]]:
    """Neighbouring nodes and the levels above them, each node as ``(first, past the last, digest)``.

    The levels end at one node if nothing is beside these nodes, else after ``LEVELS`` steps.
    """
    levels = [[(i, i + 1, node) for i, node in enumerate(nodes)]]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        runs = [levels[-1][i:i + arity] for i in range(0, len(levels[-1]), arity)]
        levels.append([(run[0][0], run[-1][1], sha256("".join(node for *_, node in run).encode()).hexdigest())
                       for run in runs])
    return levels


def _paths(levels: list[list[tuple[int, int, str]]]) -> list[str]:
    """The siblings of each node of the first level and of its ancestors, one step per level."""
    steps: list[list[str]] = [[] for _ in levels[0]]
    for below, above in zip(levels, levels[1:]):
        children = iter(below)
        for _, end, _ in above:
            family = []
            while not family or family[-1][1] < end:
                family.append(next(children))
            for first, past, _ in family:
                step = "".join(SELF if lo == first else node for lo, _, node in family)
                for i in range(first, past):
                    steps[i].append(step)
    return ["/".join(s) for s in steps]


def _grow(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """``(tree, i, size, node)`` of every ``LEVELS``-th level, the leaves first; each tree ends with ``size`` 1."""
    width = arity ** LEVELS

    def up(table: pa.Table) -> pa.Table:
        table = table.sort_by("i")
        tree, i, size = (table.column(c)[0].as_py() for c in ("tree", "i", "size"))
        top = _levels(table.column("node").to_pylist(), arity, alone=size <= width)[-1]
        return pa.table({"tree": [tree], "i": [i // width], "size": [-(-size // width)], "node": [top[0][2]]})

    levels = [leaves.select("tree", "i", "size", "node")]
    while levels[-1].where("size > 1").limit(1).count():
        stretches = levels[-1].where("size > 1").groupBy("tree", F.floor(F.col("i") / width).alias("stretch"))
        levels.append(stored(stretches.applyInArrow(up, NODE), "merkle-nodes"))
    return levels


def _descend(nodes: DataFrame, above: DataFrame, arity: int, keep: str = "") -> DataFrame:
    """Paths of ``nodes`` from those of the ancestors in ``above`` that cover them; with the columns ``keep``.

    A tree that has no nodes here keeps its entry of ``above``.
    """
    width = arity ** LEVELS

    def down(below: pa.Table, ancestors: pa.Table) -> pa.Table:
        if not below.num_rows:
            return ancestors
        below, (up,) = below.sort_by("i"), ancestors.to_pylist()
        own = _paths(_levels(below.column("node").to_pylist(), arity, alone=below.column("size")[0].as_py() <= width))
        found = {"path": ["/".join(filter(None, (path, up["path"]))) for path in own],
                 "root": [up["root"]] * len(own), "subroot": [up["subroot"]] * len(own)}
        names = [field.split()[0] for field in (PATH + keep).split(", ")]
        return pa.table({c: found[c] if c in found else below.column(c) for c in names})

    return (nodes.groupBy("tree", F.floor(F.col("i") / width).alias("stretch"))
            .cogroup(above.groupBy("tree", F.col("i").alias("stretch"))).applyInArrow(down, PATH + keep))


def _climb_down(levels: list[DataFrame], leaves: DataFrame, above: DataFrame, arity: int, keep: str) -> DataFrame:
    """Paths of all leaves, with the columns ``keep``, from the entries of ``above`` for their trees' roots."""
    for nodes in reversed(levels[1:-1]):
        above = stored(_descend(nodes, above, arity), "merkle-paths")
    return _descend(leaves, above, arity, keep)


def manifest(docs: DataFrame, columns: Sequence[str], arity: int = 3, id_col: str = "doc_id",
             group_col: str = "source", found: dict[str, Column] | None = None) -> DataFrame:
    """Per row of ``docs``: ``(_id, leaf, path, subroot, root, found)``.

    ``leaf`` is the digest of the row's ``columns``. In each group, leaves
    ascend by id; ``arity`` neighbours make a node, the last ones of a level may
    be fewer, and the group's ``subroot`` is what remains. The subroots, by name
    of the group with NULL first, make the ``root`` in the same way. ``path``
    proves the row: ``folded(leaf, path)`` is the root. ``found`` is the leaf
    that follows if the columns it names have other values, such as those of a
    copy to be checked.

    NULL is a value of its own everywhere, and rows that share an id are ordered
    by their digests. A lone row is its own subroot, and an empty table has no
    rows and no root.
    """
    values = {c: F.col(f"`{c}`") for c in columns}
    leaves = docs.select(F.col(id_col).alias("_id"),
                         F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
                         record_digest(list(values.values())).alias("node"),
                         record_digest(list({**values, **(found or {})}.values())).alias("found"))
    leaves = numbered(leaves, "tree", ["_id", "node", "found"], "merkle-leaves")
    trees = _grow(leaves, arity)

    # every tree ends with one node, on the level where its size is 1
    ends = [level.where("size = 1").select("tree", "node") for level in trees]
    subroots = ends[0]
    for more in ends[1:]:
        subroots = subroots.unionByName(more)
    subroots = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    subroots = numbered(subroots, "tree", ["group"], "merkle-groups")
    whole = _grow(subroots, arity)
    root = whole[-1].select("tree", F.lit(0).cast("bigint").alias("i"), F.lit("").alias("path"),
                            F.col("node").alias("root"), F.lit("").alias("subroot"))
    tops = _climb_down(whole, subroots, stored(root, "merkle-root"), arity, ", group string, node string")
    tops = tops.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("i"), "path", "root",
                       F.col("node").alias("subroot"))
    id_type = leaves.schema["_id"].dataType.simpleString()
    proofs = _climb_down(trees, leaves, stored(tops, "merkle-subroots"), arity,
                         f", _id {id_type}, node string, found string")
    return proofs.select("_id", F.col("node").alias("leaf"), "path", "subroot", "root", "found")
