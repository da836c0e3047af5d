"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The rows of each group are the leaves of a tree. On every level, runs of ``fan_out``
neighbours become the digest of their digests, until one is left: the group's root. The
group roots are the leaves of a last tree, whose root stands for the whole dataset. A row's
path holds the siblings that lead from its leaf to that root, so a row can be checked
against the root without reading the others.

Trees are built by windows over blocks of neighbouring leaves. A block's rows stay where
they are; the digest of a node stands at the row of its first leaf. So the siblings of a
node lie a fixed number of rows before and behind it. The digests of whole blocks are the
leaves of the next layer, which is smaller by the size of a block. No task holds more than
one block of a tree at a time, whatever the size of the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeep.sources.outputs import materialize

# Rows of a block: at most this many, and a power of the fan-out.
BLOCK_ROWS = 1024


def digest(text: Column) -> Column:
    """The SHA-256 of a text in lower-case hexadecimal digits."""
    return F.sha2(text, 256)


def record_digest(*values: Column) -> Column:
    """A digest of values of any type that have a text form.

    A null counts as ``-``, others as their length in UTF-8 bytes, a colon and their text,
    so that no two different lists of values are joined to the same text.
    """
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node, step["right"])))


def proof_digest(path: Column) -> Column:
    """A digest of all siblings on a path, from the leaf up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_at``, the row's place in its ``_tree`` by ``order`` (from 0), and ``_of``, the tree's rows.

    The rows are sorted over all tasks and written with their place in the task. What a
    task's first row of a tree has before it is then a sum over tasks, not over rows.
    """
    part = F.shiftright("_row", 33)  # the bits above the place in a task number the task
    ranged = leaves.repartitionByRange("_tree", *order).sortWithinPartitions("_tree", *order)
    placed = materialize(leaves.sparkSession, ranged.withColumn("_row", F.monotonically_increasing_id()), "merkle-leaves").withColumn("_part", part)
    counts = placed.groupBy("_tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("_of"))
    return placed.join(starts, ["_tree", "_part"]).withColumn("_at", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _climb(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Build the lowest levels of each tree over its nodes (_tree, _at, _of, _node).

    Adds ``_path``, the siblings met on these levels, and ``_top``, the digest above them.
    """
    size = fan_out**levels
    block = nodes.withColumn("_block", F.floor(F.col("_at") / size))
    rows = Window.partitionBy("_tree", "_block").orderBy("_at")
    at, of = F.col("_at"), F.col("_of")
    block = block.withColumn("_top", F.col("_node"))
    for level in range(levels):
        step = fan_out**level
        slot = at % (step * fan_out)  # leaves between the start of the node's run and the node
        left = [F.when(slot >= j * step, F.lag("_top", j * step).over(rows)).otherwise("") for j in range(fan_out - 1, 0, -1)]
        right = [
            F.when((slot < (fan_out - j) * step) & (at + j * step < of), F.lead("_top", j * step).over(rows)).otherwise("")
            for j in range(1, fan_out)
        ]
        block = block.withColumns({"_left": F.concat(*left), "_right": F.concat(*right)})
        grows = of > step  # several nodes are left on this level
        block = block.withColumns(
            {
                f"_step{level}": F.when(grows & (at % step == 0), F.struct(F.col("_left").alias("left"), F.col("_right").alias("right"))),
                "_top": F.when(grows & (slot == 0), digest(F.concat("_top", "_right"))).when(~grows, F.col("_top")),
            }
        )
    # A row's node on a level starts at the last row before it that has siblings there.
    seen = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = F.array_compact(F.array(*[F.last(f"_step{level}", ignorenulls=True).over(seen) for level in range(levels)]))
    block = block.withColumns({"_path": steps, "_top": F.first("_top").over(seen)})
    return block.drop("_left", "_right", *[f"_step{level}" for level in range(levels)])


def _levels(leaves: int, fan_out: int) -> int:
    """The levels of a tree with so many leaves, but one at least."""
    levels = 1
    while fan_out**levels < leaves:
        levels += 1
    return levels


def _trees(nodes: DataFrame, fan_out: int, block_rows: int) -> DataFrame:
    """Add ``_path`` and ``_top`` for whole trees, one layer of blocks after another."""
    most = max(1, _levels(block_rows + 1, fan_out) - 1)
    largest = nodes.agg(F.max("_of")).first()[0] or 1
    layers = []
    while (levels := _levels(largest, fan_out)) > most:
        size = fan_out**most
        layers.append(nodes)
        tops = _climb(nodes.select("_tree", "_at", "_of", "_node"), fan_out, most).where(F.col("_at") % size == 0)
        layer = tops.select("_tree", F.col("_block").alias("_at"), F.ceil(F.col("_of") / size).alias("_of"), F.col("_top").alias("_node"))
        nodes = materialize(nodes.sparkSession, layer, "merkle-layer")
        largest = -(-largest // size)
    above = _climb(nodes, fan_out, levels)
    for layer in reversed(layers):
        higher = above.select("_tree", F.col("_at").alias("_block"), F.col("_path").alias("_higher"), F.col("_top").alias("_highest"))
        here = _climb(layer, fan_out, most).join(higher, ["_tree", "_block"])
        above = here.withColumns({"_path": F.concat("_path", "_higher"), "_top": F.col("_highest")}).drop("_higher", "_highest")
    return above.drop("_block")


def with_proofs(rows: DataFrame, group: str, key: str, leaf: str = "leaf", fan_out: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to rows that each have a ``leaf`` digest.

    Leaves of a group ascend by ``key``, a null first and equal keys by their leaf, so
    repeated rows have places of their own. Groups ascend as text in UTF-8 bytes, a null
    first; it is a group as any other. The last run of a level may be short: a single node
    without siblings is hashed alone. A tree of one leaf has that leaf for its root. All
    other columns stay; a column with the name of an added one is an error.

    ``path`` holds a struct (left, right) for each level: the digests of the siblings on
    either side of the node, joined. No rows give no rows.
    """
    if fan_out < 2:
        raise ValueError("a run needs two nodes at least")
    if taken := {"subroot", "root", "path"} & set(rows.columns):
        raise ValueError(f"the rows already have columns {sorted(taken)}")
    # A struct is equal to another with a null in the same place, so a null group needs no care.
    trees = rows.select(F.struct(F.col(group).alias("group")).alias("_tree"), F.struct(F.col(key).alias("key")).alias("_key"), F.col(leaf).alias("_node"), F.struct(*rows.columns).alias("_own"))
    trees = materialize(rows.sparkSession, trees, "merkle-records")  # sorting over all tasks reads its input twice
    low = _trees(_numbered(trees, ["_key", "_node"]), fan_out, block_rows)
    low = materialize(rows.sparkSession, low.select("_tree", "_at", "_own", "_path", "_top"), "merkle-proofs")

    groups = low.where(F.col("_at") == 0).select(F.lit(0).alias("_tree"), F.col("_tree").alias("_group"), F.col("_top").alias("_node"))
    high = _trees(_numbered(groups, ["_group"]), fan_out, block_rows)
    high = high.select(F.col("_group").alias("_tree"), F.col("_path").alias("_higher"), F.col("_top").alias("_root"))
    return low.join(high, "_tree").select(
        "_own.*", F.col("_top").alias("subroot"), F.col("_root").alias("root"), F.concat("_path", "_higher").alias("path")
    )
