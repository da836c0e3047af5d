"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is its set of five-word shingles; how often one occurs in it does not count.
Each shingle sends a Poisson process of arrivals to the slots of a signature, all at the
same rate; the first arrival wins a slot. Once no later arrival can win, a document is
done. Two signatures agree in a slot with the probability Jaccard similarity.

Signatures that agree in all rows of a band meet in a bucket. The members of a large
bucket are first compared with its hub, the member that agrees most with the others.
Large buckets that this leaves in several parts are gathered into families, and there every
two members of different parts are compared, in pairs of blocks on separate tasks. Members of
small buckets are compared with one another, without the pairs that a hub has already joined.
Every link is decided on the shingle sets themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeep.llm.components import connected_components
from rowkeep.llm.words import mix, shingles, small_batches, words
from rowkeep.sources.outputs import materialize

SIMILARITY = 0.8
SLOTS = 128
ROWS_PER_BAND = 5
# Largest bucket whose members are compared with one another at once.
BLOCK = 16
# Members of a family in one block; a task compares two blocks.
FAMILY_BLOCK = 512
# Shingles counted at once in a pair of blocks.
SHINGLES_AT_ONCE = 4096
# Estimates stray; pairs this far below the similarity asked for are still verified.
ESTIMATE_SLACK = 0.15

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(hashes: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The winning element of each slot: one row of SLOTS per text.

    Elements are distinct within a text; ``owner`` is the text of each.
    """
    first = np.full(texts * SLOTS, np.inf)
    winner = np.zeros(texts * SLOTS, np.uint64)
    at = np.zeros(len(hashes))
    turn = np.zeros(1, np.uint64)
    while len(hashes):
        drawn = mix(hashes + turn * _STEP)
        at = at - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weights
        slot = owner * SLOTS + (drawn & np.uint64(SLOTS - 1)).astype(np.int64)
        np.minimum.at(first, slot, at)
        won = first[slot] == at
        winner[slot[won]] = hashes[won]
        going = at < first.reshape(texts, SLOTS).max(axis=1)[owner]
        hashes, weights, owner, at = hashes[going], weights[going], owner[going], at[going]
        turn += np.uint64(1)
    return winner.reshape(texts, SLOTS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands, an 8-bit sketch and the shingle set of each text; a text without words has no band."""
    bands = SLOTS // ROWS_PER_BAND
    for batch in batches:
        for found in words(batch.column(3)):
            hashes, bounds = shingles(found)
            texts = len(bounds) - 1
            owner = np.repeat(np.arange(texts), np.diff(bounds))
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[: len(hashes)])
            hashes, owner = hashes[new], owner[new]
            signed = signatures(hashes, np.ones(len(hashes)), owner, texts)
            keys = np.zeros((texts, bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for row in range(ROWS_PER_BAND):
                keys = mix(keys * _STEP + signed[:, row * bands : (row + 1) * bands])
            counts = np.bincount(owner, minlength=texts)
            ends = np.concatenate([[0], np.cumsum(counts)])
            sets = (hashes >> np.uint64(32)).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
            sketch = (mix(signed) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch.column(i).slice(found.first_text, texts) for i in range(3)],
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[counts > 0].ravel().view(np.int64))),
                    pa.array([s.tobytes() for s in sketch], pa.binary()),
                    pa.array([sets[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                ],
                names=["doc_id", "t1", "t2", "bands", "sketch", "shingles"],
            )


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows (bucket, block, doc_id, sketch, joined) so that no block is cut in two."""
    held: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        if len(held):
            bucket, block = held["bucket"].to_numpy(), held["block"].to_numpy()
            other = np.flatnonzero((bucket != bucket[-1]) | (block != block[-1]))
            cut = int(other[-1]) + 1 if len(other) else 0
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
    if held is not None and len(held):
        yield held


def _agreements(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of the same block, with the share of slots in which they agree."""
    bucket, block = rows["bucket"].to_numpy(), rows["block"].to_numpy()
    sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SLOTS)
    start = np.arange(len(rows))
    for apart in range(1, len(rows)):
        start = start[: np.searchsorted(start, len(rows) - apart)]
        start = start[(bucket[start] == bucket[start + apart]) & (block[start] == block[start + apart])]
        if not len(start):
            return
        yield start, start + apart, (sketch[start] == sketch[start + apart]).mean(axis=1)


def _pairs_in_blocks(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            docs, joined = rows["doc_id"].to_numpy(), rows["joined"].to_numpy()
            for a, b, agree in _agreements(rows):
                close = (agree >= least) & (joined[a] != joined[b])
                a_id, b_id = docs[a[close]], docs[b[close]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a_id, b_id)), pa.array(np.maximum(a_id, b_id))], names=["a", "b"])

    return run


def _hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each block, the row that agrees most with the others."""
    for rows in _whole_blocks(batches):
        total = np.zeros(len(rows))
        for a, b, agree in _agreements(rows):
            total[a] += agree
            total[b] += agree
        bucket, block = rows["bucket"].to_numpy(), rows["block"].to_numpy()
        order = np.lexsort((-total, block, bucket))
        first = np.concatenate([[True], (bucket[order][1:] != bucket[order][:-1]) | (block[order][1:] != block[order][:-1])])
        yield from rows.take(pa.array(order[first])).select(["bucket", "doc_id", "sketch"]).combine_chunks().to_batches()


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket (with its size ``n``) into blocks and bring blocks together."""
    block = F.pmod(F.xxhash64("doc_id", "bucket"), F.ceil(F.col("n") / BLOCK))
    dealt = members.select(*members.drop("n").columns, block.alias("block"))
    return dealt.repartition("bucket", "block").sortWithinPartitions("bucket", "block")


def _sized(members: DataFrame) -> DataFrame:
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")


def _hub_pairs(members: DataFrame, least: float) -> DataFrame:
    """Pair each member of a large bucket with the bucket's hub, found by rounds of blocks."""
    spark = members.sparkSession
    large = members.where(F.col("n") > BLOCK)
    hubs = large
    while True:
        hubs = materialize(spark, _in_blocks(hubs).mapInArrow(_hubs, "bucket long, doc_id long, sketch binary"), "near-duplicates")
        again = _sized(hubs)
        if again.isEmpty():
            break
        # A bucket that has its hub stays as it is.
        hubs = hubs.join(hubs.groupBy("bucket").agg(F.count("*").alias("n")), "bucket")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, SLOTS) for i in (2, 3))
                yield batch.filter(pa.array((a == b).mean(axis=1) >= least)).select(["a", "b"])

    found = large.join(hubs.select("bucket", F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch")), "bucket").where("doc_id <> hub")
    return found.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"), "sketch", "hub_sketch").mapInArrow(close, "a long, b long")


def _verified(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(a.as_buffer(), "<u4"), np.frombuffer(b.as_buffer(), "<u4")
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(both >= least * (len(x) + len(y) - both) - 1e-9)
            yield batch.filter(pa.array(same, pa.bool_())).select(["a", "b"])

    return run


def _similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """A square matrix that tells which sets have at least the given Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, at, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What one set alone holds is in no intersection.
    shared = holders[at] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(holders > 1) - 1)[at[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        a, b = np.searchsorted(column, [first, first + SHINGLES_AT_ONCE])
        held = np.zeros((len(sets), int(column[b - 1]) + 1 - first), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        both += held @ held.T
    return both >= least * (sizes[:, None] + sizes - both.astype(float)) - 1e-9


def _forest(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what the matrix joins, one for each node but the first of a tree."""
    left = np.ones(len(linked), bool)
    for root in range(len(linked)):
        edge = np.array([root] if left[root] else [], int)
        left[edge] = False
        while len(edge):
            reached = np.flatnonzero(left & linked[edge].any(axis=0))
            yield edge[linked[np.ix_(edge, reached)].argmax(axis=0)], reached
            left[reached] = False
            edge = reached


def _links_in_families(least: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            bucket, block = rows["bucket"].to_numpy(), rows["block"].to_numpy()
            new = np.flatnonzero((bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])) + 1
            for start, end in zip([0, *new], [*new, len(rows)]):
                docs = rows["doc_id"].slice(start, end - start).to_numpy()
                sets = [np.frombuffer(s.as_buffer(), "<u4") for s in rows["shingles"].slice(start, end - start)]
                for a, b in _forest(_similar(sets, least)):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(docs[a], docs[b])), pa.array(np.maximum(docs[a], docs[b]))], names=["a", "b"])

    return run


def _family_links(members: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Links between the members of large buckets that are not yet joined into one part.

    Buckets of different bands that share members form one family, so that two members meet
    once and not in every band. The largest part of a family is not compared with itself.
    """
    spark = members.sparkSession
    large = members.where(F.col("n") > BLOCK).select("bucket", "doc_id", "joined")
    parted = large.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.min("joined").alias("low"), F.max("joined").alias("high")).where("low <> high")
    families = connected_components(large.join(parted, "bucket").select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    rows = families.select(F.col("node").alias("doc_id"), F.col("component").alias("bucket")).join(large.select("doc_id", "joined").distinct(), "doc_id")
    rows = materialize(spark, rows, "near-duplicates")
    parts = rows.groupBy("bucket", "joined").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("bucket").agg(F.max_by("joined", F.struct("n", "joined")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n"))
    # Blocks of the largest part come first, then those of the others.
    n_main, n_other = F.ceil(F.col("n_main") / FAMILY_BLOCK), F.ceil((F.col("n") - F.col("n_main")) / FAMILY_BLOCK)
    dealt = rows.join(sizes, "bucket").select("bucket", "doc_id", (F.col("joined") == F.col("main")).alias("in_main"), n_main.alias("n_main"), (n_main + n_other).alias("n"))
    place = F.xxhash64("doc_id")
    own = F.when(F.col("in_main"), F.pmod(place, "n_main")).otherwise(F.col("n_main") + F.pmod(place, F.col("n") - F.col("n_main")))
    others = F.sequence(F.when(F.col("in_main"), F.col("n_main")).otherwise(F.lit(0).cast("long")), F.col("n") - 1)
    met = dealt.withColumn("own", own).join(sets, "doc_id").select("bucket", "doc_id", "shingles", "n", "own", F.explode(others).alias("other")).where("own <> other")
    pairs = met.select("bucket", (F.least("own", "other") * F.col("n") + F.greatest("own", "other")).alias("block"), "doc_id", "shingles")
    blocks = pairs.repartition("bucket", "block").sortWithinPartitions("bucket", "block")
    return materialize(spark, blocks.mapInArrow(_links_in_families(least), "a long, b long"), "near-duplicates")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) for every document; a group is named by its smallest doc_id.

    Documents are in one group if a chain of pairs joins them whose shingle sets have at
    least the given Jaccard similarity. Equal texts always are. A null text counts as
    empty; texts without words are alike only if equal. Rows with a null doc_id are left
    out, and repeated rows are listed once each.
    """
    spark = docs.sparkSession
    small_batches(spark)
    body = F.coalesce("text", F.lit(""))
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64(body).alias("t1"), F.xxhash64(F.lit("second"), body).alias("t2"), body.alias("text"))
    signed = materialize(spark, texts.mapInArrow(_sign, "doc_id long, t1 long, t2 long, bands array<long>, sketch binary, shingles binary"), "near-duplicates")
    # Equal texts are one text from here on.
    same = signed.groupBy("t1", "t2").agg(F.min("doc_id").alias("text_id"))
    firsts = same.select(F.col("text_id").alias("doc_id"))
    buckets = signed.select("doc_id", "bands").join(firsts, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("bucket")).distinct()
    shared = materialize(spark, _sized(buckets), "near-duplicates")
    members = shared.join(signed.select("doc_id", "sketch").dropDuplicates(["doc_id"]), "doc_id")

    sets = signed.join(firsts, "doc_id", "left_semi").select("doc_id", "shingles").dropDuplicates(["doc_id"])

    def verify(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct()
        for side in ("a", "b"):
            both = both.join(sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")), side)
        found = both.select("a", "b", "a_set", "b_set").mapInArrow(_verified(similarity), "a long, b long")
        return materialize(spark, found, "near-duplicates")

    least = similarity - ESTIMATE_SLACK
    to_hubs = verify(_hub_pairs(members, least))
    joined = connected_components(to_hubs).withColumnRenamed("node", "doc_id")
    members = members.join(joined, "doc_id", "left").withColumn("joined", F.coalesce("component", "doc_id")).drop("component")
    in_small = verify(_in_blocks(members.where(F.col("n") <= BLOCK)).mapInArrow(_pairs_in_blocks(least), "a long, b long"))
    edges = to_hubs.union(_family_links(members, sets, similarity)).union(in_small)

    group = connected_components(edges).withColumnRenamed("node", "text_id")
    named = same.join(group, "text_id", "left").select("t1", "t2", F.coalesce("component", "text_id").alias("group_id"))
    return signed.select("doc_id", "t1", "t2").join(named, ["t1", "t2"]).select("doc_id", "group_id")
