"""Deal documents into shards so that bytes, tokens and rows are balanced together.

Documents with equal texts form a group and stay together. Small groups are packed as
bundles, so that the packing works on a few thousand sizes however large the table is;
a group larger than a whole shard is cut into parts. Each unit, from the largest to
the smallest, goes to the shard where the dot product of its size with the room left is
highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowkeep.sources.outputs import materialize

# Bundles of small groups; each is a numbering cell of about 1/BUNDLES of the rows.
BUNDLES = 4096


def _sizes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per document with its size in each dimension, without the text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        (F.length(body) - F.length(F.translate(body, " \n\t", "")) + 1).cast("long").alias("tokens"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.xxhash64(body).alias("group"),
    )


def pack(units: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unit; ``units`` has a row of sizes for each.

    Sizes are taken as parts of a shard's fair share. Of the shards with room, the one
    whose room left points most nearly where the unit's size does is chosen.
    """
    parts = units / np.maximum(units.sum(axis=0) / shards, 1)
    left = np.ones((shards, units.shape[1]))
    chosen = np.zeros(len(units), np.int64)
    for i in np.argsort(-parts.max(axis=1), kind="stable"):
        fits = (left >= parts[i] - 1e-9).all(axis=1)
        score = left @ parts[i]
        chosen[i] = np.where(fits, score, score - 1e9).argmax() if fits.any() else score.argmax()
        left[chosen[i]] -= parts[i]
    return chosen


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document: doc_id, size (UTF-8 bytes + 1), text_crc32, shard and slot.

    Slots number the rows of a shard from 0 without gaps. A null text counts as empty.
    Documents with equal texts share a shard, unless they exceed a shard's fair share of the
    rows, bytes or tokens; then they are spread.
    Repeated rows are placed like any other; an empty table gives no rows.
    """
    sizes = materialize(docs.sparkSession, _sizes(docs, doc_id, text), "sharding")
    groups = sizes.groupBy("group").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"))
    total = groups.agg(F.sum("rows"), F.sum("bytes"), F.sum("tokens")).first()
    if not total[0]:
        return _place(sizes.withColumns({"cell": F.lit(0), "part": F.lit(0)}), {}, shards)
    # At most 3 * BUNDLES groups can be this large.
    names = ["rows", "bytes", "tokens"]
    share = F.greatest(*[F.col(n) / float(t) for n, t in zip(names, total)])
    large = {r["group"]: r["share"] for r in groups.select("group", share.alias("share")).where(F.col("share") * BUNDLES > 1).collect()}
    parts = {g: int(np.ceil(share * BUNDLES)) for g, share in large.items()}

    cells = sizes.withColumn("cell", F.pmod("group", F.lit(BUNDLES)))
    if parts:
        known = docs.sparkSession.createDataFrame([(g, -1 - i, n) for i, (g, n) in enumerate(sorted(parts.items()))], "group long, large long, parts long")
        cells = cells.join(F.broadcast(known), "group", "left").withColumn("cell", F.coalesce("large", "cell")).drop("large")
        part: Column = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts"), F.lit(0))
        cells = cells.withColumn("part", part).drop("parts")
    else:
        cells = cells.withColumn("part", F.lit(0))
    found = cells.groupBy("cell", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens")).orderBy("cell", "part").collect()

    order = sorted(parts)
    units: dict[tuple[int, int], list[int]] = {}  # what is placed as one: a bundle, a whole group or a part of one
    for i, row in enumerate(found):
        whole = row["cell"] >= 0 or large[order[-1 - row["cell"]]] * shards <= 1
        units.setdefault((row["cell"], 0 if whole else row["part"]), []).append(i)
    vectors = np.array([[sum(found[i][n] for i in own) for n in names] for own in units.values()], float)
    placed: dict[tuple[int, int], tuple[int, int]] = {}
    ends = [0] * shards
    for own, shard in zip(units.values(), pack(vectors, shards)):
        for i in own:
            placed[found[i]["cell"], found[i]["part"]] = int(shard), ends[shard]
            ends[shard] += found[i]["rows"]
    return _place(cells, placed, shards)


def _place(cells: DataFrame, placed: dict[tuple[int, int], tuple[int, int]], shards: int) -> DataFrame:
    """Number the rows within each cell and add where the cell begins in its shard."""
    rows = [(c, p, s, first) for (c, p), (s, first) in placed.items()]
    where = cells.sparkSession.createDataFrame(rows, "cell long, part long, shard int, first long")
    within = F.row_number().over(Window.partitionBy("cell", "part").orderBy("doc_id", "size", "text_crc32"))
    return (
        cells.withColumn("within", within - 1)
        .join(F.broadcast(where), ["cell", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"))
    )
