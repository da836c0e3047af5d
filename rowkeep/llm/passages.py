"""Remove byte strings of a given length that also occur elsewhere in the corpus.

Every window of ``length`` bytes is judged by whether an equal one starts anywhere else.
Windows are sorted into groups without listing them one by one:

1. Each window has an anchor, the string of ANCHOR bytes in it with the smallest hash.
   Consecutive windows with one anchor form a stretch. Equal windows have equal anchors.
2. Stretches that are equal from end to end repeat as a whole. That settles copies and
   the inside of shared passages.
3. What is left are stretches at the ends of shared passages, whose anchor occurs in
   other stretches too. Only their windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.llm.words import mix, small_batches, text_bytes
from rowkeep.sources.outputs import materialize

LENGTH = 400
ANCHOR = 200

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(23).integers(1, 1 << 63, 256, dtype=np.uint64)


class Rolling:
    """Hashes of any strings of one text."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Rolling.powers) <= len(data):
            size = 2 * len(data) + 1
            Rolling.powers, Rolling.inverses = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (_BASE, _INVERSE))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * self.powers[: len(data)], out=self.sums[1:])

    def runs(self, length: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes that start from ``start`` to before ``stop``."""
        stop = len(self.sums) - length if stop is None else stop
        return mix((self.sums[start + length : stop + length] - self.sums[start:stop]) * self.inverses[start:stop])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def _stretches(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First and last window of each stretch, its anchor's hash and that of all its bytes."""
    rolling = Rolling(data)
    own = rolling.runs(anchor)
    least, width, want = own, 1, length - anchor + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    # A new stretch begins where the smallest hash changes or has just been left behind.
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (own[: len(least) - 1] == least[:-1])])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(least)]]) - 1
    return first, last, least[first], rolling.spans(first, last + length)


def repeated_strings(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts elsewhere too.

    Adds ``kept`` (the UTF-8 bytes that are left), ``n_bytes`` and ``removed`` (start and
    end of each maximal run of removed bytes). All copies go, the first one included;
    strings are judged on the whole input. A null text counts as empty. ``docs`` needs a
    unique doc_id; rows where it is null stay as they are. Columns of the names added
    are replaced.
    """
    spark = docs.sparkSession
    small_batches(spark)
    name = "repeated-strings"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            found = [(i, *_stretches(data[a:b], length, anchor)) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b - a >= length]
            if found:
                owner = np.repeat([f[0] for f in found], [len(f[1]) for f in found])
                first, last, least, whole = (np.concatenate([f[k] for f in found]) for k in range(1, 5))
                columns = [batch.column(0).take(pa.array(owner)), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(least.view(np.int64)), pa.array(whole.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "last", "anchor", "whole"])

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    stretches = texts.mapInArrow(find, "doc_id long, first int, last int, anchor long, whole long")
    # Most anchors occur once and are of no further interest. The stretches are found twice,
    # since there are too many to write.
    shared = stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # Written, so that the join has a shuffle of its own, which Spark can split at a common anchor.
    shared = materialize(spark, shared, name)
    stretches = materialize(spark, stretches.join(shared, "anchor"), name)
    kinds = stretches.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "last")).alias("one"))
    kinds = materialize(spark, kinds, name)
    equal = stretches.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"]).select("doc_id", "first", "last")

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    ends = kinds.join(several, "anchor").groupBy("one.doc_id").agg(F.collect_list(F.struct("one.first", "one.last")).alias("ends"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for i, own in enumerate(batch.column(2).to_pylist()):
                rolling = Rolling(data[bounds[i] : bounds[i + 1]])
                hashes = np.concatenate([rolling.runs(length, e["first"], e["last"] + 1) for e in own])
                at = np.concatenate([np.arange(e["first"], e["last"] + 1) for e in own]).astype(np.int32)
                where = pa.array(np.full(len(at), batch.column(0)[i].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), where, pa.array(at)], names=["window", "doc_id", "first"])

    # Used twice and not written: both uses and the removal below read one shuffle of the texts.
    single = texts.join(ends, "doc_id").mapInArrow(windows, "window long, doc_id long, first int")
    again = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    found = single.join(again, "window").select("doc_id", "first", F.col("first").alias("last"))
    covered = equal.union(found).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("_covered"))

    kept = docs.drop("kept", "n_bytes", "removed", "_covered")
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string("kept binary, n_bytes long, removed array<struct<start: long, end: long>>").fields])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, bounds = text_bytes(batch.column(batch.schema.get_field_index("text")))
            left, runs = [], []
            for i, own in enumerate(batch.column(batch.num_columns - 1)):
                text = data[bounds[i] : bounds[i + 1]]
                depth = np.zeros(len(text) + 1, np.int32)
                if own.is_valid:
                    np.add.at(depth, own.values.field("first").to_numpy(), 1)
                    np.add.at(depth, own.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                left.append(text[~gone].tobytes())
                runs.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
            columns = [pa.array(left, pa.binary()), pa.array(np.diff(bounds)), pa.array(runs, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=schema.names)

    known = kept.where(F.col("doc_id").isNotNull())
    joined = known.join(covered, "doc_id", "left").select(*[known[c] for c in kept.columns], "_covered")
    unknown = kept.where(F.col("doc_id").isNull()).withColumn("_covered", F.lit(None).cast(covered.schema["_covered"].dataType))
    return joined.union(unknown).mapInArrow(remove, schema)
