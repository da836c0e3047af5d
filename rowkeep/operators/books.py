"""Book submissions: insert-only writes into the catalogue, with per-request outcomes.

Semantics: requests count in seq order. A valid submission whose id is neither
stored nor inserted by an earlier valid submission inserts its cleaned row; every
other valid one is a duplicate; invalid ones change nothing. Stored rows are never
altered.

Plan: because inserts never overwrite, "first valid submission per id" is a plain
aggregate (min over seq), not an ordered scan. One groupBy over the valid
submissions unioned with the stored rows yields, per id, the stored row and the
winning submission; the new catalogue, the outcomes and the replies all derive from
that key state. The aggregate combines map-side, so a key that receives a large
share of all submissions is reduced before the shuffle, and the outcome join is a
key-to-one-row join that adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeep.functions.fields import WHITESPACE, strip_whitespace
from rowkeep.operators.validate import ERROR_TYPE, NON_FIELD, validate_book_posts
from rowkeep.sources.tables import distinct_requests

_TEXT = ("title", "authour")


def validated_submissions(posts: DataFrame) -> DataFrame:
    """Distinct submissions, parsed and validated: seq, id, title, authour, is_valid, errors."""
    return validate_book_posts(distinct_requests(posts)).select(
        "seq", "id", "title", "authour", "is_valid", "errors"
    )


def key_state(catalog: DataFrame, validated: DataFrame, with_title_count: bool = False) -> DataFrame:
    """Per id: was_stored, the stored row, the first valid submission (winner_*) and n_valid."""
    subs = validated.where("is_valid").select(
        "id",
        "seq",
        F.struct(*_TEXT).alias("sub_row"),
        F.col("title").alias("sub_title"),
        F.lit(None).cast("struct<title:string,authour:string>").alias("stored_row"),
    )
    stored = catalog.select(
        "id",
        F.lit(None).cast("long").alias("seq"),
        F.lit(None).cast("struct<title:string,authour:string>").alias("sub_row"),
        F.lit(None).cast("string").alias("sub_title"),
        F.struct(*_TEXT).alias("stored_row"),
    )
    aggs = [
        F.max("stored_row").alias("stored_row"),
        F.min("seq").alias("first_valid_seq"),
        F.min_by("sub_row", "seq").alias("winner_row"),
        F.count("seq").alias("n_valid"),
    ]
    if with_title_count:
        aggs.append(F.count_distinct("sub_title").alias("n_titles"))
    state = subs.unionByName(stored).groupBy("id").agg(*aggs)
    return state.withColumns(
        {
            "was_stored": F.col("stored_row").isNotNull(),
            "winner_seq": F.when(F.col("stored_row").isNull(), F.col("first_valid_seq")),
        }
    )


def catalog_after(state: DataFrame) -> DataFrame:
    """The catalogue once the batch is applied: stored rows unchanged plus each winner."""
    row = F.coalesce("stored_row", "winner_row")
    return state.where(row.isNotNull()).select("id", row["title"].alias("title"), row["authour"].alias("authour"))


def outcomes(validated: DataFrame, state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per submission: status (created, duplicate or invalid) and the stored row right after it.

    ``keep`` names further columns of ``validated`` to pass on.

    Submissions without a usable id skip the join (they are all invalid), so null
    keys never pile into one partition.
    """
    keyed = validated.where(F.col("id").isNotNull()).join(
        state.select("id", "stored_row", "winner_seq", "winner_row"), "id", "left"
    )
    status = (
        F.when(~F.col("is_valid"), F.lit("invalid"))
        .when(F.col("seq") == F.col("winner_seq"), F.lit("created"))
        .otherwise(F.lit("duplicate"))
    )
    reply = F.coalesce(
        F.col("stored_row"), F.when(F.col("winner_seq") <= F.col("seq"), F.col("winner_row"))
    )
    keyed = keyed.select(
        "seq", *keep, "id", "title", "authour", "is_valid", "errors", status.alias("status"),
        reply["title"].alias("book_title"), reply["authour"].alias("book_authour"),
    )
    keyless = validated.where(F.col("id").isNull()).select(
        "seq", *keep, "id", "title", "authour", "is_valid", "errors", F.lit("invalid").alias("status"),
        F.lit(None).cast("string").alias("book_title"), F.lit(None).cast("string").alias("book_authour"),
    )
    return keyed.unionByName(keyless).withColumn("n_errors", F.size("errors"))


def validated_lines(lines: DataFrame) -> DataFrame:
    """Lines of raw files, parsed and validated; one that can't be read has that as its only error."""
    checked = validate_book_posts(lines)
    unreadable = F.array(F.struct(F.lit(NON_FIELD).alias("field"), F.lit("unreadable").alias("code"))).cast(ERROR_TYPE)
    errors = F.when(F.col("is_readable"), F.col("errors")).otherwise(unreadable)
    return checked.select("seq", "file", "line", "is_readable", "id", "title", "authour", "is_valid", errors.alias("errors"))


def plain_book(df: DataFrame) -> DataFrame:
    """Add _title and _authour, equal for books that differ only in case and white space."""
    plain = [F.regexp_replace(strip_whitespace(F.lower(c)), f"[{WHITESPACE}]+", " ").alias(f"_{c}") for c in _TEXT]
    return df.select("*", *plain)


def lost_books(written: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid submissions whose key was taken and whose book the catalogue holds nowhere.

    Of those that are the same book, the earliest. Both sides are reduced to one row per
    book before they meet, so a title that very many rows share stays cheap.
    """
    book = ["_title", "_authour"]
    taken = plain_book(written.where(F.col("status") == "duplicate").select("seq", "id", *_TEXT))
    firsts = taken.groupBy(*book).agg(F.min_by(F.struct("seq", "id", *_TEXT), "seq").alias("first"))
    return firsts.join(plain_book(catalog).select(*book).distinct(), book, "left_anti").select("first.*")


def first_free_key(catalog: DataFrame, room: int) -> int:
    """The start of ``room`` free keys in a row, near the low end of the positive keys.

    Keys are grouped by their number of binary digits. Behind the greatest key of each
    group, the rest of that group is free.
    """
    digits = F.length(F.bin("id")).alias("digits")
    greatest = {r["digits"]: r["greatest"] for r in catalog.where(F.col("id") > 0).groupBy(digits).agg(F.max("id").alias("greatest")).collect()}
    for n in range(1, 64):
        start = greatest.get(n, 2 ** (n - 1) - 1) + 1
        if 2**n - start >= room:
            return start
    raise ValueError(f"no {room} free keys in a row")


def contested_keys(state: DataFrame) -> DataFrame:
    """Ids submitted validly more than once, or validly while already stored."""
    return state.where((F.col("n_valid") >= 2) | ((F.col("n_valid") >= 1) & F.col("was_stored"))).select(
        "id", "n_valid", "was_stored", "winner_seq", "n_titles"
    )
