"""Quality rules for documents: their own repetition, and lines that their host repeats.

Menus, notices and footers stand in many documents of a host. A line that too many different
texts of one host hold is taken out, and a document that loses most of its text that way has
little of its own and is rejected. Before that, documents fail by themselves if they are too
short or repeat their own phrases.

Copies of a text count once per host, so an article is not taken for a footer because it was
copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.llm.words import text_bytes
from rowkeep.sources.outputs import materialize

LEAST_WORDS = 50
# Percent of words that may lie in repeated runs of three words.
MOST_REPEATED = 50
# A host's line is common if more texts than this hold it, and more than this share of them.
MOST_TEXTS = 10
MOST_SHARE = 0.01
# Share of its characters that a document must keep without common lines.
LEAST_KEPT = 0.5

WINDOW_WORDS = 3
# Text bytes counted at once; about 60 bytes of working memory go to each.
SLICE_BYTES = 2 << 20

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _parts(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The items of lists, and the number of the list that each is in."""
    return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)


def _codes(items: pa.Array) -> np.ndarray:
    """A number for each item, the same for equal items."""
    return items.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _repeated_words(text: np.ndarray, words: pa.Array) -> np.ndarray:
    """Which words lie in a run of three words that is found again in the same text."""
    covered = np.zeros(len(words), bool)
    last = WINDOW_WORDS - 1
    at = np.flatnonzero(text[: len(text) - last] == text[last:]) if len(text) > last else np.zeros(0, int)
    if not len(at):
        return covered
    codes = _codes(words)
    run = text[at].astype(np.int64)
    for k in range(WINDOW_WORDS):  # number the runs one word longer each time
        _, run, found = np.unique(run * (codes.max() + 1) + codes[at + k], return_inverse=True, return_counts=True)
    for k in range(WINDOW_WORDS):
        covered[at[found[run] > 1] + k] = True
    return covered


def _count(texts: pa.Array) -> pa.StructArray:
    """The statistics of some texts without nulls."""

    def total(text: np.ndarray, weights: np.ndarray | None = None) -> pa.Array:
        return pa.array(np.bincount(text, weights, len(texts)).astype(np.int64))

    text, words = _parts(pc.ascii_split_whitespace(texts))
    some = pc.not_equal(words, "")
    text, words = text[some.to_numpy(zero_copy_only=False)], words.filter(some)
    of_line, lines = _parts(pc.split_pattern(texts, "\n"))
    some = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    of_line, lines = of_line[some.to_numpy(zero_copy_only=False)], _codes(lines.filter(some))
    _, first = np.unique(of_line * (lines.max(initial=0) + 1) + lines, return_index=True)
    again = np.ones(len(lines), bool)
    again[first] = False
    counts = [
        total(text),
        total(text, pc.utf8_length(words).to_numpy(zero_copy_only=False)),
        pc.count_substring_regex(texts, "[#*$%&|<>]").cast(pa.int64()),
        total(of_line[again]),
        total(text[_repeated_words(text, words)]),
    ]
    return pa.StructArray.from_arrays(counts, names=list(STATISTICS))


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """Counts over whole texts; a null text counts as empty.

    Words are what ASCII white space separates. ``word_chars`` counts their characters,
    ``n_symbols`` the characters # * $ % & | < >, ``n_dup_lines`` the lines with a word that
    equal an earlier line, and ``n_repeat_words`` the words in runs of three words that the
    text holds twice or more, the first one included.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())

    def slices() -> Iterator[pa.Array]:
        _, bounds = text_bytes(texts)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield _count(texts[at:to])
            at = to

    return pa.concat_arrays([*slices()] or [_count(texts)])


def line_form(line: Column) -> Column:
    """What lines are compared by: no white space at the ends, lower case, every digit a 0."""
    return F.translate(F.lower(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))), "123456789", "000000000")


def common_lines(docs: DataFrame, host: str, most_texts: int = MOST_TEXTS, most_share: float = MOST_SHARE) -> DataFrame:
    """The common lines of each text: one row (_host, _text, _common).

    ``_text`` is the hash of a text. ``_common`` has its characters in lines (``total``),
    those in common lines (``removed``) and the places of these (``lines``). Texts without a
    common line have no row.
    """
    form = F.transform(F.split("text", "\n"), line_form)
    total = F.aggregate("forms", F.lit(0).cast("long"), lambda n, x: n + F.length(x))
    texts = docs.where(F.col(host).isNotNull()).select(F.col(host).alias("_host"), F.xxhash64("text").alias("_text"), form.alias("forms"))
    lines = texts.select("_host", "_text", total.alias("total"), F.posexplode("forms").alias("at", "form")).where(F.col("form") != "")
    # Copies of a text are one from here on.
    lines = lines.select("_host", "_text", "total", "at", F.xxhash64("form").alias("line"), F.length("form").alias("chars")).distinct()
    lines = materialize(docs.sparkSession, lines, "host-lines")
    texts_of_host = lines.select("_host", "_text").distinct().groupBy("_host").agg(F.count("*").alias("texts"))
    holders = lines.select("_host", "line", "_text").distinct().groupBy("_host", "line").agg(F.count("*").alias("holders"))
    common = holders.where(F.col("holders") > most_texts).join(texts_of_host, "_host").where(F.col("holders") > most_share * F.col("texts"))
    found = lines.join(common.select("_host", "line"), ["_host", "line"])
    common = F.struct(F.first("total").alias("total"), F.sum("chars").alias("removed"), F.collect_list("at").alias("lines"))
    return found.groupBy("_host", "_text").agg(common.alias("_common"))


def judge(docs: DataFrame, host: str, most_texts: int = MOST_TEXTS, most_share: float = MOST_SHARE, least_kept: float = LEAST_KEPT) -> DataFrame:
    """Judge every document, and take the common lines of its host out of its text.

    Adds the counts of ``text_statistics`` (before lines are taken out), ``base_failed``
    (fewer than LEAST_WORDS words, or more than MOST_REPEATED percent of them in repeated
    runs) and ``kept``, and replaces ``text`` by what is left of it. Columns of these names
    are replaced, all others and all rows stay.

    A null or empty text has no words and fails. Documents without a host are judged by their
    own text alone. Repeated rows are judged alike. No documents give no rows.
    """
    own = [c for c in docs.columns if c not in (*STATISTICS, "base_failed", "kept")]
    judged = docs.select(*own, F.col(host).alias("_host"), F.xxhash64("text").alias("_text"), text_statistics("text").alias("_counts"))
    found = judged.join(common_lines(docs, host, most_texts, most_share), ["_host", "_text"], "left")
    left = F.array_except(F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1), F.col("_common.lines"))
    rest = F.array_join(F.transform(left, lambda i: F.get(F.split("text", "\n"), i)), "\n")
    failed = (F.col("_counts.n_words") < LEAST_WORDS) | (100 * F.col("_counts.n_repeat_words") > MOST_REPEATED * F.col("_counts.n_words"))
    depleted = F.coalesce(F.col("_common.removed") > (1 - least_kept) * F.col("_common.total"), F.lit(False))
    return found.select(
        *[F.when(F.col("_common").isNull(), F.col(c)).otherwise(rest).alias(c) if c == "text" else F.col(c) for c in own],
        "_counts.*", failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
    )
