"""Declared schemas of the stored tables and request logs, and scans that use them.

Tables are always read with their declared schema, never an inferred one, so a
column of the wrong type fails at the scan instead of deep inside a job. Filters
and projections applied afterwards reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.specs import BOOKS, STUDENTS

BOOK_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

STUDENT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("actor", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

ADMIN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("object_id", T.StringType()),
        T.StructField("object_repr", T.StringType()),
        T.StructField("action_flag", T.IntegerType()),
        T.StructField("change_message", T.StringType()),
    ]
)

ADMIN_USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("is_staff", T.BooleanType()),
        T.StructField("is_superuser", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("date_joined", T.TimestampType()),
        T.StructField("last_login", T.TimestampType()),
    ]
)

SCHEMAS = {
    "book_catalog": BOOKS.schema(),
    "student_roster": STUDENTS.schema(),
    "book_posts": BOOK_POSTS_SCHEMA,
    "student_requests": STUDENT_REQUESTS_SCHEMA,
    "admin_log": ADMIN_LOG_SCHEMA,
    "admin_users": ADMIN_USERS_SCHEMA,
}

CHANGE_OPS = ("create", "update", "patch", "delete")
BODY_OPS = ("create", "update", "patch")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan the named table under ``base_dir`` (one Parquet file or folder per table)."""
    return read_table(spark, table_path(base_dir, name), SCHEMAS[name])


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per seq. Rows sharing a seq are redelivered copies of one request."""
    return requests.dropDuplicates(["seq"])


def utc_day(ts_col: str) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
