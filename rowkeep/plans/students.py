"""Student roster jobs: reads, validation reports, the change log and its reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowkeep import session
from rowkeep.operators import changes as ops
from rowkeep.operators import copies
from rowkeep.operators.carry import carry_last
from rowkeep.operators.validate import error_rows
from rowkeep.sources import outputs
from rowkeep.sources.tables import BODY_OPS, CHANGE_OPS, distinct_requests, load, utc_day
from rowkeep.specs import STUDENTS

_FIELDS = STUDENTS.names
_VALUES = [f.name for f in STUDENTS.value_fields]


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "student_roster").select(*_FIELDS)


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "student_requests")


def validated(spark: SparkSession, base_dir: str, ops_: tuple[str, ...] = CHANGE_OPS, before: dt.datetime | None = None, bodies: bool = False) -> DataFrame:
    """Distinct requests with the given ops, validated once and written to a run folder.

    With ``before``, only requests received before that instant are kept. The raw
    bodies are left out unless ``bodies`` asks for them.
    """
    session.configure(spark)
    reqs = requests(spark, base_dir)
    if before is not None:
        reqs = reqs.where(F.col("received_at") < F.lit(before))
    checked = ops.validated_requests(reqs, ops_, STUDENTS)
    return outputs.materialize(spark, checked if bodies else checked.drop("content_type", "payload"), "student_validated")


def change_log(spark: SparkSession, base_dir: str, ops_: tuple[str, ...] = CHANGE_OPS, before: dt.datetime | None = None) -> ops.ChangeLog:
    return ops.classify(roster(spark, base_dir), validated(spark, base_dir, ops_, before), STUDENTS, materialized=True)


# Reads -------------------------------------------------------------------------------


def student_roster_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored students, every declared field, exactly as stored."""
    return roster(spark, base_dir)


def student_retrieve_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct read request answered from the stored roster: found with fields, or not_found."""
    reads = distinct_requests(requests(spark, base_dir).where(F.col("op") == "retrieve")).select(
        "seq", F.col("target_id").alias("id")
    )
    hits = roster(spark, base_dir).withColumn("_found", F.lit(True))
    return reads.join(hits, "id", "left").select(
        "seq",
        "id",
        F.when(F.col("_found"), "found").otherwise("not_found").alias("status"),
        *_VALUES,
    )


def student_admin_page(spark: SparkSession, base_dir: str, page: int = 1) -> DataFrame:
    """One admin list page: key descending, 100 rows a page, with the table's total count.

    The page is a top-k (offset + limit over a global sort), so only the first
    page*100 rows per partition travel to the final sort.
    """
    page = max(int(page), 1)
    table = roster(spark, base_dir)
    total = table.agg(F.count("*")).scalar()
    ranked = table.orderBy(F.col("id").desc()).limit(page * 100).offset((page - 1) * 100)
    w = Window.orderBy(F.col("id").desc())
    return ranked.select(
        (F.row_number().over(w) + (page - 1) * 100).cast("long").alias("position"),
        "id",
        F.concat(F.lit("Student object ("), F.col("id").cast("string"), F.lit(")")).alias("label"),
        *_VALUES,
        total.cast("long").alias("total"),
    )


# Validation reports ----------------------------------------------------------------


def student_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct create, update or patch body checked against the student rules."""
    session.configure(spark)
    v = ops.validated_requests(requests(spark, base_dir), BODY_OPS, STUDENTS)
    return v.select("seq", "op", *_FIELDS, "set_fields", "is_valid", "errors")


def validation_error_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failing field and code of every invalid change request."""
    return error_rows(validated(spark, base_dir, BODY_OPS), ["seq"])


def validation_error_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per op, field and code."""
    errs = error_rows(validated(spark, base_dir, BODY_OPS), ["seq", "op"])
    return errs.groupBy("op", "field", "code").agg(F.count("*").alias("n_requests"))


def request_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid create, update and patch requests with their raw columns and errors, written aside."""
    v = validated(spark, base_dir, BODY_OPS, bodies=True)
    bad = v.where(~F.col("is_valid")).select(
        "seq", "received_at", "op", "target_id", "content_type", "payload", "errors"
    )
    out = outputs.run_dir(spark, "request_quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def student_unique_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests whose usable body key is already stored under another row than the one addressed."""
    v = validated(spark, base_dir, BODY_OPS).where(F.col("id").isNotNull())
    stored = roster(spark, base_dir).select("id")
    taken = v.join(stored, "id", "left_semi")
    return taken.where(
        (F.col("op") == "create") | F.col("target_id").isNull() | (F.col("id") != F.col("target_id"))
    ).select("seq", "id")


# The change log ----------------------------------------------------------------------


def student_request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What happened to each distinct change request when the log is applied in order."""
    return change_log(spark, base_dir).outcomes().select("seq", "op", "id", "status")


def request_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct change requests per op and status."""
    return student_request_outcomes(spark, base_dir).groupBy("op", "status").agg(F.count("*").alias("n_requests"))


def student_change_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster after the whole change log, written with outcomes and an error report."""
    session.configure(spark)
    return ops.apply_changes(roster(spark, base_dir), requests(spark, base_dir), STUDENTS, outputs.run_dir(spark, "student_change_batch"))


def _with_key_changes(spark: SparkSession, base_dir: str) -> tuple[ops.ChangeLog, DataFrame]:
    """The change log with key changes allowed, and the rows it leads to with their lineage, written."""
    log = ops.classify(roster(spark, base_dir), validated(spark, base_dir), STUDENTS, key_changes=True, materialized=True)
    return log, outputs.materialize(spark, copies.lineage(log), "student_lineage")


def student_change_batch_with_rekeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster after the whole change log, in which a changed key copies the row to the new key.

    Every request sees the copies made before it, as the service would have it. Outcomes
    and an error report are written beside the new roster.
    """
    log, rows = _with_key_changes(spark, base_dir)
    return ops.write_results(log, rows.select(*_FIELDS), outputs.run_dir(spark, "student_change_batch_with_rekeys"))


def student_copy_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students who exist under several keys, because a changed key leaves the old row behind.

    One row per such key: the student's first key and the request that created it (null if
    stored), how many copies lie between, the request that made this copy, and how many
    rows the student has now.
    """
    _, rows = _with_key_changes(spark, base_dir)
    rows = rows.select("id", "origin", "generation", "copied_seq")
    families = rows.groupBy("origin").agg(F.count("*").alias("n_students")).where(F.col("n_students") > 1)
    return rows.join(families, "origin").select(
        "id", F.col("origin.key").alias("origin_id"), F.col("origin.seq").alias("origin_seq"), "generation", "copied_seq", "n_students"
    )


def deleted_student_erasure(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log without the bodies sent for students who are gone, written anew.

    A student is gone if a request deleted the row and none exists at the end. Applying
    the result gives the same roster as the log itself. One row per distinct request;
    ``erased`` tells whether its body was of a gone student, whatever became of it.
    """
    log = change_log(spark, base_dir)
    outcomes = outputs.materialize(spark, log.outcomes().select("seq", "op", "id", "status"), "student_outcomes")
    gone = outcomes.where(F.col("status") == "deleted").select("id").distinct().join(log.final_table().select("id"), "id", "left_anti")
    theirs = outcomes.where(F.col("op").isin(*BODY_OPS)).join(gone, "id", "left_semi").select("seq", F.lit(True).alias("erased"))
    rows = distinct_requests(requests(spark, base_dir)).join(theirs, "seq", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    return outputs.materialize(spark, rows.withColumn("payload", F.when(~F.col("erased"), F.col("payload"))), "erased_student_requests")


def _batch_of(op: str):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return change_log(spark, base_dir, (op,)).final_table()

    return job


student_create_batch = _batch_of("create")
student_create_batch.__doc__ = "The roster after only the create requests: the first valid create per free key wins."
student_update_batch = _batch_of("update")
student_update_batch.__doc__ = "The roster after only the full updates: sent fields replaced, absent optional fields kept."
student_patch_batch = _batch_of("patch")
student_patch_batch.__doc__ = "The roster after only the patches: each sets just the fields it sends."


def student_delete_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows not named by any delete request; deletes of missing keys change nothing."""
    deletes = requests(spark, base_dir).where((F.col("op") == "delete") & F.col("target_id").isNotNull())
    return roster(spark, base_dir).join(deletes.select(F.col("target_id").alias("id")).distinct(), "id", "left_anti")


def roster_as_of(spark: SparkSession, base_dir: str, at: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The roster as it stood at an instant: only requests received before it are applied."""
    return change_log(spark, base_dir, before=at).final_table()


def roster_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students added, removed or changed (with the changed fields) between the stored roster and the result."""
    before = roster(spark, base_dir).select("id", F.struct(*_VALUES).alias("b"))
    after = change_log(spark, base_dir).final_table().select("id", F.struct(*_VALUES).alias("a"))
    joined = before.join(after, "id", "full")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"b.{f}").eqNullSafe(F.col(f"a.{f}")), F.lit(f)) for f in _VALUES])
    )
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").when(F.size(changed) > 0, "changed")
    return joined.select(
        "id", change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    ).where(F.col("change").isNotNull())


def student_key_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key addressed by the log: requests, successes, first and last seq, and whether it exists at the end."""
    log = change_log(spark, base_dir)
    per_key = log.outcomes().where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status").isin(*ops.SUCCESS)).alias("n_succeeded"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    final = log.final_table().select("id", F.lit(True).alias("exists_at_end"))
    return per_key.join(final, "id", "left").select(
        "id", "n_requests", "n_succeeded", "first_seq", "last_seq", F.coalesce("exists_at_end", F.lit(False)).alias("exists_at_end")
    )


def roster_size_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students existing at the end of each UTC day, from the first to the last day with change requests.

    The running total is a window over one row per day, so its size is bounded by
    the length of the log's time span, not by the data.
    """
    outcomes = change_log(spark, base_dir).outcomes()
    per_day = outcomes.groupBy(utc_day("received_at").alias("day")).agg(
        F.count_if(F.col("status") == "created").alias("n_created"),
        F.count_if(F.col("status") == "deleted").alias("n_deleted"),
    )
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    stored = roster(spark, base_dir).agg(F.count("*")).scalar()
    daily = days.join(per_day, "day", "left").fillna(0, ["n_created", "n_deleted"])
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "day", "n_created", "n_deleted",
        (stored + F.sum(F.col("n_created") - F.col("n_deleted")).over(running)).cast("long").alias("n_students"),
    )


def _alters(field: str) -> Column:
    """Whether an update or patch gives a field another value than it had."""
    return F.array_contains("set_fields", field) & ~F.col(field).eqNullSafe(F.col(f"{field}_before"))


def student_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each successful add, change and delete, with the names of the fields a change altered."""
    rows = change_log(spark, base_dir).with_values_before().where(F.col("status").isin(*ops.SUCCESS))
    differs = [F.when(_alters(f), F.lit(f)) for f in _VALUES]
    return rows.select(
        "seq", "ts", "actor", F.col("key").alias("id"),
        F.when(F.col("status") == "created", "added").when(F.col("status") == "deleted", "deleted").otherwise("changed").alias("action"),
        F.when(F.col("status") == "updated", F.array_join(F.array_compact(F.array(*differs)), ",")).alias("changed"),
    )


def student_field_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of arrival and field, how many successful changes altered the field."""
    rows = change_log(spark, base_dir).with_values_before().where(F.col("status") == "updated")
    altered = F.array_compact(F.array(*[F.when(_alters(f), F.lit(f)) for f in _VALUES]))
    named = rows.select(utc_day("received_at").alias("day"), F.explode(altered).alias("field"))
    return named.groupBy("day", "field").agg(F.count("*").alias("n_changes"))


def student_lost_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes that overwrote a value which arrived after they were sent.

    Their sender cannot have seen that value. One row per request and field, with the
    request that had written the lost value. Stored values that no request has written
    since cannot be lost this way.
    """
    rows = change_log(spark, base_dir).with_values_before(writers=True).where(F.col("status") == "updated")
    lost = [
        F.when(
            _alters(f) & (F.col(f"{f}_writer.received_at") > F.col("ts")),
            F.struct(
                F.lit(f).alias("field"),
                F.col("key").alias("id"),
                F.col(f"{f}_writer.seq").alias("lost_seq"),
                F.col(f"{f}_before").cast("string").alias("lost_value"),
                F.col(f).cast("string").alias("new_value"),
            ),
        )
        for f in _VALUES
    ]
    return rows.select("seq", F.inline(F.array_compact(F.array(*lost))))


def student_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every student row, with the requests that began and ended it.

    A version begins with a stored row, a create, or a change that alters a value, and
    ends with the key's next version or its deletion. Each of these events closes the
    version before it, which two ordered carries bring to it, so a student with very many
    changes is spread over many tasks. The versions still in force are an aggregate.
    """
    log = change_log(spark, base_dir)
    rows = log.with_values_before()
    altered = F.array_contains(F.array(*[F.coalesce(_alters(f), F.lit(False)) for f in _VALUES]), True)
    begins = (F.col("op") == "stored") | (F.col("status") == "created") | ((F.col("status") == "updated") & altered)
    values = [F.when(ops.sets(f), F.col(f)).otherwise(F.col(f"{f}_before")).alias(f) for f in _VALUES]
    stored = F.col("op") == "stored"
    event = F.struct(*values, F.when(~stored, F.col("seq")).alias("from_seq"), F.col("received_at").alias("valid_from"))
    events = rows.select(
        "key", "seq", "received_at", F.coalesce(begins, F.lit(False)).cast("long").alias("begins"), event.alias("version"), "status"
    ).where((F.col("begins") == 1) | (F.col("status") == "deleted"))
    events = outputs.materialize(spark, events, "student_versions")

    # A deletion carries on an empty version, so that a later create closes nothing.
    marked = events.withColumn("open", F.struct(F.when(F.col("begins") == 1, F.col("version")).alias("version"))).drop("version")
    closing = carry_last(marked, "key", "seq", log.cuts, ["open"])
    closing = carry_last(closing, "key", "seq", log.cuts, ["begins"], how="sum")
    closed = closing.select(
        "key", F.col("begins_before").alias("number"), F.col("open_before.version").alias("version"), F.col("seq").alias("to_seq"), F.col("received_at").alias("valid_to")
    )
    current = marked.groupBy("key").agg(F.sum("begins").alias("number"), F.max_by("open", "seq")["version"].alias("version"))
    versions = closed.unionByName(current, allowMissingColumns=True).where(F.col("version").isNotNull())
    return versions.select(
        F.col("key").alias("id"), F.col("number").alias("version"), *[F.col(f"version.{f}").alias(f) for f in _VALUES],
        "version.from_seq", "to_seq", "version.valid_from", "valid_to",
    )


def student_recent_actions_by_actor(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each signed-in actor's ten most recent successful changes (largest seq first).

    Spark plans the rank filter as a group limit applied before the shuffle too, so
    a very active actor sends at most k rows per task.
    """
    hist = student_change_history(spark, base_dir).where(F.col("actor").isNotNull())
    w = Window.partitionBy("actor").orderBy(F.col("seq").desc())
    return hist.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "actor", "rank", "seq", "id", "action"
    )


def student_retrieve_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each read answered against the roster as it stood when it arrived, writes applied in order."""
    log = change_log(spark, base_dir, CHANGE_OPS + ("retrieve",))
    rows = log.with_values_before().where(F.col("op") == "retrieve")
    found = F.col("exists_before")
    keyed = rows.select(
        "seq", F.col("key").alias("id"), F.when(found, "found").otherwise("not_found").alias("status"),
        *[F.when(found, F.col(f"{f}_before")).alias(f) for f in _VALUES],
    )
    keyless = log.keyless.where(F.col("op") == "retrieve").select(
        "seq", F.col("target_id").alias("id"), F.lit("not_found").alias("status"),
        *[F.lit(None).cast(STUDENTS.field(f).spark_type).alias(f) for f in _VALUES],
    )
    return keyed.unionByName(keyless)


# Stored-roster audits, exports and re-keys -------------------------------------------


def student_schema_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored students breaking today's name rules, per field and code, zeros included."""
    from rowkeep.operators.audit import schema_audit

    return schema_audit(roster(spark, base_dir), STUDENTS)


def roster_conformance_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored students split into conforming rows and quarantined rows with their problems.

    Writes ``conforming`` (the stored fields of rows that meet today's rules) and
    ``quarantine`` (the other rows with their problems) to a run folder, and
    returns every row, with problems and conforms, read back from the two tables.
    """
    from rowkeep.operators.audit import conformance

    checked = outputs.materialize(spark, conformance(roster(spark, base_dir), STUDENTS), "roster_conformance_checked")
    out = outputs.run_dir(spark, "roster_conformance_split")
    checked.where("conforms").select(*_FIELDS).write.mode("overwrite").parquet(f"{out}/conforming")
    checked.where(~F.col("conforms")).select(*_FIELDS, "problems").write.mode("overwrite").parquet(f"{out}/quarantine")
    good = spark.read.schema(STUDENTS.schema()).parquet(f"{out}/conforming").select(
        *_FIELDS, F.array().cast("array<string>").alias("problems"), F.lit(True).alias("conforms")
    )
    bad = spark.read.parquet(f"{out}/quarantine").select(*_FIELDS, "problems", F.lit(False).alias("conforms"))
    return good.unionByName(bad)


def roster_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored student as one JSON object text: declared key order, explicit nulls, ISO dates."""
    from rowkeep.operators.exports import export_json

    return export_json(spark, roster(spark, base_dir), STUDENTS, outputs.run_dir(spark, "roster_json_export"))


def roster_parquet_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The roster written under its declared schema and read back, checked."""
    from rowkeep.operators.exports import save_table

    return save_table(spark, roster(spark, base_dir), STUDENTS, outputs.run_dir(spark, "roster_parquet_write"))


def rekey_outcomes(stored: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Status of each update or patch whose usable body id differs from its target.

    Sources are read from ``stored`` only. not_found: the target is not stored;
    invalid: the body fails validation; duplicate: the new key is stored or was
    copied to by an earlier request; copied otherwise. Copied rows carry the source
    row with the request's set fields laid over it.
    """
    reqs = validated_df.where(
        F.col("op").isin("update", "patch") & F.col("id").isNotNull() & ~F.col("id").eqNullSafe(F.col("target_id"))
    )
    source = stored.select(F.col("id").alias("target_id"), F.struct(*_VALUES).alias("src"))
    taken = stored.select("id", F.lit(True).alias("new_taken"))
    joined = reqs.join(source, "target_id", "left").join(taken, "id", "left")
    candidate = F.col("src").isNotNull() & F.col("is_valid") & F.col("new_taken").isNull()
    first = joined.where(candidate).groupBy("id").agg(F.min("seq").alias("first_seq"))
    rows = joined.join(first, "id", "left")
    status = (
        F.when(F.col("src").isNull(), "not_found")
        .when(~F.col("is_valid"), "invalid")
        .when(F.col("new_taken") | (F.col("seq") != F.col("first_seq")), "duplicate")
        .otherwise("copied")
    )
    overlay = {
        f: F.when(F.array_contains("set_fields", f), F.col(f)).otherwise(F.col(f"src.{f}")) for f in _VALUES
    }
    return rows.select("seq", "op", "target_id", "id", status.alias("status"), *[c.alias(f) for f, c in overlay.items()])


def student_rekey_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored roster plus one copy per re-keying request that succeeds; old rows stay."""
    stored = roster(spark, base_dir)
    outcome = rekey_outcomes(stored, validated(spark, base_dir, ("update", "patch")))
    out = outputs.run_dir(spark, "student_rekey_batch")
    outcome.write.mode("overwrite").parquet(f"{out}/outcomes")
    copies = spark.read.parquet(f"{out}/outcomes").where(F.col("status") == "copied").select(*_FIELDS)
    return stored.unionByName(copies)


# Reference SQL (DuckDB) for the jobs whose result plain SQL can state.

STUDENT_ROSTER_LISTING_SQL = "SELECT id, first_name, last_name, dob FROM student_roster"

STUDENT_DELETE_BATCH_SQL = """
SELECT id, first_name, last_name, dob FROM student_roster
WHERE id NOT IN (SELECT target_id FROM student_requests WHERE op = 'delete' AND target_id IS NOT NULL)
"""

STUDENT_RETRIEVE_BATCH_SQL = """
WITH reads AS (SELECT DISTINCT seq, target_id FROM student_requests WHERE op = 'retrieve')
SELECT r.seq, r.target_id AS id, CASE WHEN s.id IS NULL THEN 'not_found' ELSE 'found' END AS status,
       s.first_name, s.last_name, s.dob
FROM reads r LEFT JOIN student_roster s ON s.id = r.target_id
"""

STUDENT_ADMIN_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY id DESC) AS position, id,
       'Student object (' || CAST(id AS VARCHAR) || ')' AS label, first_name, last_name, dob,
       (SELECT count(*) FROM student_roster) AS total
FROM student_roster ORDER BY id DESC LIMIT 100
"""

