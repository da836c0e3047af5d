"""Admin action log jobs: recent actions, daily activity, changed fields, orphans and per-object summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowkeep.functions.fields import strip_whitespace
from rowkeep.session import configure
from rowkeep.sources.bodies import strict_json
from rowkeep.sources.tables import load, utc_day

STUDENT_TYPE = "records.student"
USER_TYPE = "auth.user"


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "admin_log")


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "admin_users")


def object_key(object_id: Column) -> Column:
    """The object id as a 64-bit integer when, stripped, it is a decimal integer; else null."""
    text = strip_whitespace(object_id)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def admin_recent_actions(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each user's k latest log entries (ties in time to the larger entry id), rank 1 the latest.

    The rank filter is planned as a group limit applied before the shuffle as well,
    so a user with most of the log sends at most k rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("action_time").desc(), F.col("id").desc())
    ranked = _log(spark, base_dir).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "user_id", F.col("rank").cast("int"), "id", "action_time", "action_flag", "content_type", "object_repr"
    )


def admin_activity_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per user and UTC day, split into additions, changes and deletions, with the user name."""
    daily = _log(spark, base_dir).groupBy("user_id", utc_day("action_time").alias("day")).agg(
        F.count_if(F.col("action_flag") == 1).alias("n_added"),
        F.count_if(F.col("action_flag") == 2).alias("n_changed"),
        F.count_if(F.col("action_flag") == 3).alias("n_deleted"),
        F.count("*").alias("n_entries"),
    )
    users = _users(spark, base_dir).select("user_id", "username")
    return daily.join(users, "user_id", "left").select(
        "user_id", "day", "username", "n_added", "n_changed", "n_deleted", "n_entries"
    )


def changed_fields(root: Column) -> Column:
    """Distinct field names a change message lists under some element's changed.fields.

    ``root`` is the message parsed with strict_json. It must be a JSON array; plain
    text, empty and unparseable messages name nothing, and only string entries of a
    fields array count.
    """
    elements = F.try_variant_get(root, "$", "array<variant>")
    names = F.transform(
        elements,
        lambda e: F.filter(
            F.transform(
                F.try_variant_get(e, "$.changed.fields", "array<variant>"),
                lambda x: F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")),
            ),
            lambda n: n.isNotNull(),
        ),
    )
    is_array = F.schema_of_variant(root).startswith("ARRAY")
    return F.when(is_array, F.array_distinct(F.flatten(F.filter(names, lambda a: a.isNotNull()))))


def admin_changed_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many change entries name each field, per content type (null kept as a group)."""
    configure(spark)
    log = _log(spark, base_dir).where(F.col("action_flag") == 2).select("id", "content_type", "change_message")
    parsed = log.withColumn("_msg", strict_json(F.col("change_message")))
    named = parsed.select("content_type", F.explode(changed_fields(F.col("_msg"))).alias("field"))
    return named.groupBy("content_type", "field").agg(F.count("*").alias("n_entries"))


def admin_log_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose acting user, or whose student or user object, is not in the current tables.

    Only student entries with an integer object id take part in the join with the
    roster; the rest skip it, so entries without a usable id never share one partition.
    """
    log = _log(spark, base_dir).select("id", "user_id", "content_type", "object_id")
    users = _users(spark, base_dir).select("user_id")
    keyed = log.withColumn("_obj", object_key(F.col("object_id")))
    keyed = keyed.join(users.withColumn("_user_found", F.lit(True)), "user_id", "left").join(
        users.select(F.col("user_id").alias("_obj"), F.lit(True).alias("_obj_user_found")), "_obj", "left"
    )
    to_students = F.coalesce((F.col("content_type") == STUDENT_TYPE) & F.col("_obj").isNotNull(), F.lit(False))
    students = load(spark, base_dir, "student_roster").select(F.col("id").alias("_obj"), F.lit(True).alias("_student_found"))
    with_students = keyed.where(to_students).join(students, "_obj", "left").unionByName(
        keyed.where(~to_students).withColumn("_student_found", F.lit(None).cast("boolean"))
    )
    missing_user = F.col("_user_found").isNull()
    missing_object = (
        F.when(F.col("content_type") == STUDENT_TYPE, F.col("_student_found").isNull())
        .when(F.col("content_type") == USER_TYPE, F.col("_obj_user_found").isNull())
        .otherwise(F.lit(False))
    )
    out = with_students.select(
        "id", "user_id", "object_id", missing_user.alias("missing_user"), F.coalesce(missing_object, F.lit(False)).alias("missing_object")
    )
    return out.where(F.col("missing_user") | F.col("missing_object"))


def admin_object_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per student object: adds, changes, deletes, and the latest action's time and user."""
    log = _log(spark, base_dir).where(F.col("content_type") == STUDENT_TYPE)
    keyed = log.withColumn("_obj", object_key(F.col("object_id"))).where(F.col("_obj").isNotNull())
    return keyed.groupBy(F.col("_obj").alias("id")).agg(
        F.count_if(F.col("action_flag") == 1).alias("n_added"),
        F.count_if(F.col("action_flag") == 2).alias("n_changed"),
        F.count_if(F.col("action_flag") == 3).alias("n_deleted"),
        F.max("action_time").alias("last_action_time"),
        F.max_by("user_id", F.struct("action_time", "id")).alias("last_user_id"),
    )


# Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

ADMIN_RECENT_ACTIONS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, action_time, action_flag, content_type, object_repr FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY action_time DESC, id DESC) AS rank FROM admin_log)
WHERE rank <= 10
"""

ADMIN_ACTIVITY_DAILY_SQL = """
SELECT l.user_id, CAST(timezone('UTC', l.action_time) AS DATE) AS day, u.username,
       count(*) FILTER (WHERE action_flag = 1) AS n_added, count(*) FILTER (WHERE action_flag = 2) AS n_changed,
       count(*) FILTER (WHERE action_flag = 3) AS n_deleted, count(*) AS n_entries
FROM admin_log l LEFT JOIN admin_users u ON u.user_id = l.user_id
GROUP BY ALL
"""
