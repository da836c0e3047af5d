"""Find benchmark items inside training documents.

The items form an inverted index with BM25 weights, scaled so that a passage with all of
an item's words scores 1. Items lie in blocks, and each term knows its highest weight in
each block. Every passage of every document is a query: its terms step through the items
together, past all items and blocks whose highest weights cannot reach the threshold. What is
retrieved is verified by the word runs that document and item share.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.llm.words import SHINGLE_WORDS, Words, shingles, small_batches, words

# Items are indexed in parts of at most this many words; passages are twice as long.
PART_WORDS = 64
BLOCK_PARTS = 16
# Items searched for at once; more of them take more passes over the documents.
ITEMS_AT_ONCE = 1024
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
# The order of a sum may change its last digits.
ROUNDING = 1e-9
K1, B = 1.2, 0.75

LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"


class Index:
    """Inverted index of a bounded number of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        split = [text.rstrip().rpartition("\n") for _, text in items]
        # An item's last line is its answer; an item of one line is both.
        self.questions = self._hash([q or a for q, _, a in split])
        self.answers = self._hash([a for _, _, a in split])
        parts = [(i, own[at : at + PART_WORDS]) for i, own in enumerate(self._hash([t for _, t in items])) for at in range(0, len(own), PART_WORDS)]
        parts.sort(key=lambda p: len(p[1]))
        self.items = np.array([i for i, _ in parts], np.int64)
        self.half = max((len(own) for _, own in parts), default=1)
        found = [np.unique(own, return_counts=True) for _, own in parts]
        part = np.repeat(np.arange(len(parts)), [len(t) for t, _ in found])
        self.terms, term, held_by = np.unique(np.concatenate([t for t, _ in found] or [np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
        times = np.concatenate([c for _, c in found] or [np.zeros(0)])
        length = np.array([len(own) for _, own in parts], float)
        rare = np.log(1 + (len(parts) - held_by + 0.5) / (held_by + 0.5))
        weight = rare[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[part] / max(length.mean() if len(length) else 1, 1)))
        weight /= np.bincount(part, weight, minlength=len(parts))[part]
        order = np.argsort(term, kind="stable")
        # Lists, since the cursors read them one by one.
        self.parts, self.weights = part[order].tolist(), weight[order].tolist()
        self.ends = np.concatenate([[0], np.cumsum(held_by)])
        self.highest = np.zeros((len(self.terms) + 1, len(parts) // BLOCK_PARTS + 1))
        np.maximum.at(self.highest, (term, part // BLOCK_PARTS), weight)  # the last row is for unknown words

    @staticmethod
    def _hash(texts: list[str]) -> list[np.ndarray]:
        return [w.hashes[a:b] for w in words(pa.array(texts, pa.string())) for a, b in zip(w.bounds[:-1], w.bounds[1:])]

    def retrieve(self, found: Words) -> Iterator[tuple[int, int, float]]:
        """(text, item, score) of every passage and item that reach LEAST_SCORE."""
        if not len(found.hashes) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, found.hashes), len(self.terms) - 1)
        at = np.where(self.terms[at] == found.hashes, at, len(self.terms))
        # A passage is two neighbouring halves, so that each part of an item lies whole in one.
        counts = np.diff(found.bounds)
        halves = -(-counts // self.half)
        owner = np.repeat(np.arange(len(counts)), halves)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(halves) - halves, halves)
        starts = found.bounds[owner] + number * self.half
        bounds = np.add.reduceat(self.highest[at], starts, axis=0)
        same = owner[1:] == owner[:-1]
        bounds[:-1][same] += bounds[1:][same]
        hopeful = bounds >= LEAST_SCORE
        for i in np.flatnonzero(hopeful.any(axis=1)):
            text = owner[i]
            terms = np.unique(at[starts[i] : min(starts[i] + 2 * self.half, found.bounds[text + 1])])
            for part, score in self._reaching(terms[terms < len(self.terms)]):
                yield int(text), int(self.items[part]), score

    def _reaching(self, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        """(part, score) of the parts that reach LEAST_SCORE with these different terms.

        Each term has a cursor on its next part. In the order of these parts, the pivot is
        the first at which the terms' highest weights add up to the threshold: no part
        before it can reach it. The cursors behind jump there; a pivot in a block that
        cannot reach the threshold sends them to the next block that can.
        """
        highest = self.highest[terms]
        blocks = np.flatnonzero(highest.sum(axis=0) >= LEAST_SCORE - ROUNDING).tolist()
        if not blocks:
            return
        top = highest[:, blocks].max(axis=1)
        there = top > 0
        cursors = [[self.parts[at], at, end, most] for at, end, most in zip(self.ends[terms[there]].tolist(), self.ends[terms[there] + 1].tolist(), top[there].tolist())]
        while cursors:
            cursors.sort()
            reach, pivot = 0.0, None
            for cursor in cursors:
                reach += cursor[3]
                if reach >= LEAST_SCORE - ROUNDING:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return
            block = bisect_left(blocks, pivot // BLOCK_PARTS)
            if block == len(blocks):
                return
            goal = max(pivot, blocks[block] * BLOCK_PARTS)
            if cursors[0][0] == goal:
                score = sum(self.weights[c[1]] for c in takewhile(lambda c: c[0] == goal, cursors))
                if score >= LEAST_SCORE:
                    yield goal, score
                goal += 1
            for cursor in takewhile(lambda c: c[0] < goal, cursors):
                cursor[1] = bisect_left(self.parts, goal, cursor[1], cursor[2])
                cursor[0] = self.parts[cursor[1]] if cursor[1] < cursor[2] else None
            cursors = [c for c in cursors if c[0] is not None]


def overlap(item: np.ndarray, text: np.ndarray) -> float:
    """The share of an item's runs of five words (of all, if fewer) that a text has."""
    if not len(item):
        return 0.0
    size = min(SHINGLE_WORDS, len(item))
    own, other = (shingles(Words(0, x, np.array([0, len(x)])), size)[0] for x in (item, text))
    return float(np.isin(own, other).mean())


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks``: the benchmark items (item_id, text) that each document holds.

    An item is held if at least LEAST_OVERLAP of the five-word runs of its question and
    of its answer are. Items without id or words are left out; a null text holds none.
    An existing column of that name is replaced; all rows stay.
    """
    spark = docs.sparkSession
    small_batches(spark)
    known = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    groups = max(1, -(-known.count() // ITEMS_AT_ONCE))
    result = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    for group in range(groups):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        result = _search(result, Index(sorted((r["item_id"], r["text"]) for r in rows)))
    return result


def _search(docs: DataFrame, index: Index) -> DataFrame:
    """Append what one index finds to the leaks of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = T.StructType([*docs.drop("leaks").schema.fields, T.StructField("leaks", docs.schema["leaks"].dataType)])
    kept = docs.drop("leaks").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            leaks: list[dict[int, dict]] = [{} for _ in range(batch.num_rows)]
            for found in words(batch.column(batch.schema.get_field_index("text"))):
                for text, item, score in own.retrieve(found):
                    if own.ids[item] in leaks[found.first_text + text]:
                        continue
                    there = found.hashes[found.bounds[text] : found.bounds[text + 1]]
                    asked, answered = overlap(own.questions[item], there), overlap(own.answers[item], there)
                    if min(asked, answered) >= LEAST_OVERLAP:
                        leaks[found.first_text + text][own.ids[item]] = {"item_id": own.ids[item], "score": score, "question_overlap": asked, "answer_overlap": answered}
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
            before = batch.column(batch.schema.get_field_index("leaks")).to_pylist()
            column = pa.array([[*old, *new.values()] for old, new in zip(before, leaks)], kind)
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in range(len(kept))], column], names=[*kept, "leaks"])

    return docs.select(*kept, "leaks").mapInArrow(run, schema)
