"""Language identification by nearest centroid.

A text is a vector of byte-trigram counts over its lower-cased letters, damped, weighted
by inverse document frequency and normalised. Each language has several centroids, found
by clustering labelled texts. The nearest centroid by cosine gives the language; a text
too far from all of them is rejected, unless it is too short to tell.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.llm.words import small_batches, text_bytes

UNKNOWN = "und"
DIMENSIONS = 4096
# The classifier is fitted on about this many labelled texts of each language.
TEXTS_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 3
# Cosine to the nearest centroid below which a long text is rejected.
LEAST_SIMILARITY = 0.1
# A text has few of its language's trigrams if it has few at all, so the limit starts at
# nothing and reaches half of that at so many trigrams.
HALF_LIMIT_TRIGRAMS = 40

# ASCII letters stay; other ASCII bytes separate words; parts of non-ASCII letters stay.
_KEEP = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


class Centroids(NamedTuple):
    languages: list[str]  # of each centroid
    vectors: np.ndarray  # one normalised row per centroid
    weights: np.ndarray  # inverse document frequency by dimension


def trigram_counts(column: pa.Array) -> np.ndarray:
    """Damped trigram counts, one row of DIMENSIONS per text; null is empty."""
    data, bounds = text_bytes(pc.utf8_lower(column))
    out = np.zeros((len(column), DIMENSIONS), np.float32)
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        x = _KEEP[data[a:b]]
        if len(x) >= 3:
            code = (x[:-2] << np.uint32(16)) | (x[1:-1] << np.uint32(8)) | x[2:]
            at = (code * np.uint32(2654435761)) >> np.uint32(20)
            out[i] = np.log1p(np.bincount(at[code != 0x202020], minlength=DIMENSIONS))
    return out


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from texts far from one another."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = _normalised(np.array([vectors[own == j].sum(axis=0) if (own == j).any() else centres[j] for j in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE, centroids: int = CENTROIDS_PER_LANGUAGE) -> Centroids:
    """Learn centroids from labelled texts; rows without text or language are left out.

    About ``per_language`` different texts of each language, and at least one, are drawn by
    a hash of the text. Their vectors, not the texts, are gathered. Without labelled texts the
    model knows no language.
    """
    small_batches(labelled.sparkSession)
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    place = F.xxhash64("text")
    draw = F.pmod(place, F.lit(1 << 30)) / float(1 << 30)
    different = known.select("lang", place.alias("place"), draw.alias("draw")).distinct()
    # The text drawn first is always in, so that no language is without one.
    shares = {r["lang"]: max(per_language / r["n"], r["first"]) for r in different.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("first")).collect()}
    if not shares:
        return Centroids([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32))
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    drawn = known.where(draw <= share).dropDuplicates(["lang", "text"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = trigram_counts(batch.column(0))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([x.astype(np.float16).tobytes() for x in found], pa.binary())], names=["lang", "vector"])

    rows = sorted((r["lang"], bytes(r["vector"])) for r in drawn.mapInArrow(vectors, "lang string, vector binary").collect())
    names = np.array([lang_ for lang_, _ in rows])
    raw = np.array([np.frombuffer(v, np.float16) for _, v in rows], np.float32)
    weights = np.log((1 + len(raw)) / (1 + (raw > 0).sum(axis=0))).astype(np.float32) + 1
    unit = _normalised(raw * weights)
    found = [(lang_, centre) for lang_ in sorted(shares) for centre in _cluster(unit[names == lang_], centroids)]
    return Centroids([lang_ for lang_, _ in found], np.array([c for _, c in found], np.float32), weights)


def identify(docs: DataFrame, model: Centroids, text: str = "text", least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_rejected`` to every row.

    A text that is null or has no letter is ``und`` with score 0, and rejected. So is
    ``lang_rejected`` true where the nearest centroid is less similar than asked for;
    ``lang_pred`` still names it. Less is asked of shorter texts. A model without languages
    says ``und`` with score 0 of every text and rejects only those without a letter. Existing
    columns of those names are replaced.
    """
    small_batches(docs.sparkSession)
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_rejected", T.BooleanType())]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, centres, weights = shared.value
        names = np.array([*languages, UNKNOWN], object)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            counts = trigram_counts(column)
            similar = np.zeros((len(column), 1)) if not languages else _normalised(counts * weights) @ centres.T
            trigrams = np.expm1(counts).sum(axis=1)
            limit = least_similarity * trigrams / (trigrams + HALF_LIMIT_TRIGRAMS) if languages else 0
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False))
            best = np.where(letters, similar.argmax(axis=1), len(languages))
            score = np.where(letters, similar.max(axis=1), 0).astype(float).clip(0, 1)
            out = [pa.array(names[best], pa.string()), pa.array(score), pa.array(~letters | (score < limit))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *out], names=[*batch.schema.names, *[f.name for f in added]])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))
