"""Book catalogue jobs: listing, lookup, batch insert, outcomes, replies, exports and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeep import session
from rowkeep.operators import books as ops
from rowkeep.operators.validate import error_rows
from rowkeep.sources import outputs
from rowkeep.sources.files import read_request_lines
from rowkeep.sources.tables import load, utc_day
from rowkeep.specs import BOOKS


def book_catalog_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored book with every column, exactly as stored."""
    return load(spark, base_dir, "book_catalog").select(*BOOKS.names)


def book_key_lookup(spark: SparkSession, base_dir: str, key: int = 7) -> DataFrame:
    """The stored book with one key: zero or one row. The equality reaches the Parquet scan."""
    return load(spark, base_dir, "book_catalog").where(F.col("id") == F.lit(int(key)).cast("long"))


def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct submissions, validated once and written to a run folder."""
    session.configure(spark)
    return outputs.materialize(spark, ops.validated_submissions(load(spark, base_dir, "book_posts")), "book_validated")


def book_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct submission checked: id, title and authour required, text not blank."""
    session.configure(spark)
    return ops.validated_submissions(load(spark, base_dir, "book_posts"))


def book_post_validation_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failing field of every invalid submission, with the key it was meant for."""
    return error_rows(book_request_validation(spark, base_dir), ["seq", "id"])


def book_duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Books stored under more than one key: same title and author but for case and white space.

    group_id is the smallest key among them. Groups are an aggregate joined back to the
    books, so a title that very many books share is spread over many tasks.
    """
    books = ops.plain_book(load(spark, base_dir, "book_catalog").select(*BOOKS.names))
    groups = books.groupBy("_title", "_authour").agg(F.min("id").alias("group_id"), F.count("*").alias("n_books"))
    return books.join(groups.where("n_books > 1"), ["_title", "_authour"]).select(*BOOKS.names, "group_id", "n_books")


def book_post_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per submission: created, duplicate or invalid, with its error count."""
    validated = _validated(spark, base_dir)
    state = ops.key_state(load(spark, base_dir, "book_catalog"), validated)
    return ops.outcomes(validated, state).select("seq", "id", "status", F.col("n_errors").cast("int"))


def book_post_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per submission: the reply 'New Book' and the row stored under its id right after it."""
    validated = _validated(spark, base_dir)
    state = ops.key_state(load(spark, base_dir, "book_catalog"), validated)
    return ops.outcomes(validated, state).select(
        "seq", F.lit("New Book").alias("message"), "id", "book_title", "book_authour"
    )


def book_contested_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids submitted validly more than once, or validly while already stored."""
    validated = _validated(spark, base_dir)
    return ops.contested_keys(ops.key_state(load(spark, base_dir, "book_catalog"), validated, with_title_count=True))


def run_book_batch(spark: SparkSession, catalog: DataFrame, posts: DataFrame, out_dir: str) -> DataFrame:
    """Apply a batch of raw submissions and write the results under ``out_dir``.

    Writes ``outcomes`` (one row per distinct submission), ``errors`` (one row per
    failing field of an invalid submission) and ``catalog`` (the new catalogue,
    rows ordered by id inside each file), and returns the catalogue read back.
    The outcomes are written first and the other two read from them, so the
    parse and validation run once.
    """
    session.configure(spark)
    return _insert(spark, catalog, ops.validated_submissions(posts), out_dir)


def _insert(spark: SparkSession, catalog: DataFrame, submissions: DataFrame, out_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Insert validated submissions; outcomes and errors also carry the columns in ``keep``."""
    validated = outputs.materialize(spark, submissions, "book_validated")
    state = ops.key_state(catalog, validated)
    outputs.write_parquet(ops.outcomes(validated, state, keep), f"{out_dir}/outcomes")
    written = spark.read.parquet(f"{out_dir}/outcomes")
    outputs.write_parquet(error_rows(written.where(~F.col("is_valid")), ["seq", *keep, "id"]), f"{out_dir}/errors")
    return outputs.write_and_read_back(
        spark, ops.catalog_after(state), f"{out_dir}/catalog", BOOKS.schema(), sort_by="id"
    )


def book_post_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue after applying the whole submission log, written to a new run folder."""
    out = outputs.run_dir(spark, "book_post_batch")
    return run_book_batch(spark, load(spark, base_dir, "book_catalog"), load(spark, base_dir, "book_posts"), out)


def import_book_files(spark: SparkSession, catalog: DataFrame, folder: str, out_dir: str) -> DataFrame:
    """Insert the books of a folder of raw text files and report on every line.

    Lines count in the order of file name and line; ``sources.files`` says what they hold.
    Writes ``outcomes``, ``errors`` (with file and line) and ``catalog`` under ``out_dir``,
    and returns file, line, id and status: created, duplicate, invalid or unreadable.
    """
    session.configure(spark)
    lines = ops.validated_lines(read_request_lines(spark, folder))
    _insert(spark, catalog, lines, out_dir, keep=("file", "line", "is_readable"))
    status = F.when(F.col("is_readable"), F.col("status")).otherwise("unreadable")
    return spark.read.parquet(f"{out_dir}/outcomes").select("file", "line", "id", status.alias("status"))


def book_lost_post_rescue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store valid books that were lost because their key was taken, each under a new free key.

    The new keys keep the order and the distances of the submissions' seq, so no ranking
    over all of them is needed. The rescued books are added to the catalogue of the batch.
    """
    out = outputs.run_dir(spark, "book_lost_post_rescue")
    catalog = run_book_batch(spark, load(spark, base_dir, "book_catalog"), load(spark, base_dir, "book_posts"), out)
    lost = outputs.materialize(spark, ops.lost_books(spark.read.parquet(f"{out}/outcomes"), catalog), "lost_books")
    low, high = lost.agg(F.min("seq"), F.max("seq")).first()
    start = 0 if low is None else ops.first_free_key(catalog, high - low + 1)
    new_id = F.lit(start).cast("long") + (F.col("seq") - F.lit(low or 0).cast("long"))
    rescued = outputs.materialize(spark, lost.select("seq", F.col("id").alias("taken_id"), new_id.alias("new_id"), "title", "authour"), "rescued_books")
    rescued.select(F.col("new_id").alias("id"), "title", "authour").write.mode("append").parquet(f"{out}/catalog")
    return rescued


def book_post_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions per UTC arrival day and status, with redelivered copies counted apart."""
    validated = _validated(spark, base_dir)
    state = ops.key_state(load(spark, base_dir, "book_catalog"), validated)
    status = ops.outcomes(validated, state).select("seq", "status")
    copies = load(spark, base_dir, "book_posts").groupBy("seq").agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("n_rows")
    )
    return (
        copies.join(status, "seq")
        .groupBy(utc_day("received_at").alias("day"), "status")
        .agg(F.count("*").alias("n_requests"), F.sum(F.col("n_rows") - 1).alias("n_copies"))
    )


def book_catalog_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored book as one JSON object text (keys in declared order, explicit nulls).

    The rows are written as a JSON-lines folder and read back from it.
    """
    from rowkeep.operators.exports import export_json

    out = outputs.run_dir(spark, "book_catalog_json_export")
    return export_json(spark, load(spark, base_dir, "book_catalog"), BOOKS, out)


def book_catalog_parquet_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalogue written under its declared schema and read back, checked."""
    from rowkeep.operators.exports import save_table

    out = outputs.run_dir(spark, "book_catalog_parquet_write")
    return save_table(spark, load(spark, base_dir, "book_catalog"), BOOKS, out)


def book_schema_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of stored books breaking each declared text rule (blank, length, NUL)."""
    from rowkeep.operators.audit import schema_audit

    return schema_audit(load(spark, base_dir, "book_catalog"), BOOKS, stored_limits=True)


# Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

BOOK_CATALOG_LISTING_SQL = "SELECT id, title, authour FROM book_catalog"

BOOK_KEY_LOOKUP_SQL = "SELECT id, title, authour FROM book_catalog WHERE id = 7"
