"""Change logs for a declared table: creates, full updates, patches and deletes applied as if one at a time.

No loop over requests. The sequential rules reduce to per-key facts:

* after a valid create the key always exists (created, or already there), and after
  a delete it never does (deleted, or not found). So whether a key exists before a
  request is the last such mark among the key's earlier requests, or whether the
  key was stored. That is an ordered carry per key (rowkeep.operators.carry), the
  only ordered step, and it is built to stay balanced on a hot key;
* every status follows from that flag, the request's own validity and, for a
  request whose body names another key, whether that other key exists at that
  moment (a second probe through the same carry);
* the final table takes, per key, each field's latest value over successful
  writes (a create sets every field) and drops keys whose last success is a
  delete: an aggregate that combines map-side.

Where key changes are allowed, a request may also copy a row to a free key. Then a key
can exist because of another key's requests; rowkeep.operators.copies settles that.

Requests without a usable key go around the carry, so they never pile into one
partition. The fields and their rules come from a TableSpec, so any declared table with
an integer key can be kept this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeep.operators import copies
from rowkeep.operators.carry import carry_last, order_cuts
from rowkeep.operators.validate import ERROR_TYPE, validate
from rowkeep.sources import outputs
from rowkeep.sources.bodies import parse_bodies
from rowkeep.sources.tables import BODY_OPS, distinct_requests
from rowkeep.specs import TableSpec

MIN_SEQ = -(2**63)
SUCCESS = ("created", "updated", "deleted", "copied")

_REQUEST_COLS = ["seq", "received_at", "ts", "actor", "op", "target_id", "content_type", "payload"]
_ADDED_COLS = ["set_fields", "is_valid", "errors", "key", "exists_before", "status"]


def _check_spec(spec: TableSpec) -> None:
    if spec.field(spec.key).kind != "int":
        raise ValueError(f"the key of {spec.name} must be an integer, as requests address rows by one")
    if taken := set(spec.names) & {*_REQUEST_COLS, *_ADDED_COLS}:
        raise ValueError(f"fields of {spec.name} share a name with columns of the request log: {sorted(taken)}")


def validated_requests(requests: DataFrame, ops: tuple[str, ...], spec: TableSpec) -> DataFrame:
    """Distinct requests with an op in ``ops``; bodies of create, update and patch are validated.

    Adds the declared fields (cleaned body values), set_fields, is_valid and errors. A patch
    checks only what it sends. Requests without a body (delete, retrieve) are valid and set
    nothing. No field may be named as a column of the log.
    """
    _check_spec(spec)
    reqs = distinct_requests(requests.where(F.col("op").isin(*ops)).select(*_REQUEST_COLS))
    # Requests without a body count as partial, so that no errors are gathered for them.
    checked = validate(parse_bodies(reqs), spec, partial=~F.col("op").isin("create", "update"))
    body = F.col("op").isin(*BODY_OPS)
    empty_errors = F.array().cast(ERROR_TYPE)
    return checked.select(
        *_REQUEST_COLS,
        *[F.when(body, F.col(n)).alias(n) for n in spec.names],
        F.when(body, F.col("set_fields")).otherwise(F.array().cast("array<string>")).alias("set_fields"),
        F.when(body, F.col("is_valid")).otherwise(F.lit(True)).alias("is_valid"),
        F.when(body, F.col("errors")).otherwise(empty_errors).alias("errors"),
    )


def _rekeys(spec: TableSpec) -> F.Column:
    """Update or patch whose body names a usable key other than the one addressed."""
    key = F.col(spec.key)
    named = F.col("op").isin("update", "patch") & key.isNotNull() & F.col("target_id").isNotNull() & (key != F.col("target_id"))
    return F.coalesce(named, F.lit(False))


@dataclass
class ChangeLog:
    """A classified change log.

    ``keyed`` holds one row per stored row (op 'stored') and per request with a
    usable key, with ``key``, ``exists_before`` and ``status``; ``keyless`` holds
    the requests without one. ``cuts`` are the order cuts used by the carries.
    """

    spec: TableSpec
    keyed: DataFrame
    keyless: DataFrame
    cuts: list[int]

    @property
    def values(self) -> list[str]:
        return [f.name for f in self.spec.value_fields]

    def outcomes(self) -> DataFrame:
        """seq, op, id, status, errors (with 'unique' added where a taken key made it invalid)."""
        cols = ["seq", "received_at", "ts", "actor", "op", F.col("key").alias("id"), "status", "errors", "set_fields"]
        keyed = self.keyed.where(F.col("op").isin("create", "update", "patch", "delete")).select(*cols)
        return keyed.unionByName(self.keyless.select(*cols))

    def final_table(self) -> DataFrame:
        """The table after every request: one row per key that exists at the end.

        For logs without key changes; ``copies.lineage`` gives it for others.
        """
        ok = (F.col("op") == "stored") | F.col("status").isin(*SUCCESS)
        latest = [F.max_by(F.col(f), F.when(ok & sets(f), F.col("seq"))).alias(f) for f in self.values]
        final = self.keyed.groupBy("key").agg(F.max_by(F.col("op"), F.when(ok, F.col("seq"))).alias("_last_op"), *latest)
        kept = final.where(F.col("_last_op").isNotNull() & (F.col("_last_op") != "delete"))
        return kept.select(*[F.col("key").alias(n) if n == self.spec.key else F.col(n) for n in self.spec.names])

    def with_values_before(self, writers: bool = False) -> DataFrame:
        """``keyed`` plus ``<field>_before``: the key's values just before each row.

        With ``writers``, also ``<field>_writer``: seq and received_at of the row that
        wrote that value (received_at is null for a stored row).

        A second carry over the successful writes; used for change history and for
        reads answered in order.
        """
        ok = (F.col("op") == "stored") | F.col("status").isin("created", "updated")
        staged = self.keyed.withColumns(
            {f"_v_{f}": F.when(ok & sets(f), F.struct(F.col(f).alias("v"), *(["seq", "received_at"] if writers else []))) for f in self.values}
        )
        carried = carry_last(staged, "key", "seq", self.cuts, [f"_v_{f}" for f in self.values])
        added = {f"{f}_before": F.col(f"_v_{f}_before.v") for f in self.values}
        if writers:
            added |= {f"{f}_writer": F.col(f"_v_{f}_before").dropFields("v") for f in self.values}
        return carried.withColumns(added).drop(*[f"_v_{f}" for f in self.values], *[f"_v_{f}_before" for f in self.values])


def sets(field: str) -> F.Column:
    """Whether a row writes ``field``: stored rows and creates set all fields, others their set_fields."""
    return F.col("op").isin("stored", "create") | F.array_contains(F.col("set_fields"), field)


def classify(table: DataFrame, validated: DataFrame, spec: TableSpec, key_changes: bool = False, materialized: bool = False) -> ChangeLog:
    """Give every request its status, applying the log in seq order against ``table``.

    ``validated`` comes from validated_requests. Unless ``materialized`` says it was
    already read back from a written table, it is written first, so the filters
    below read plain columns instead of re-running the body parse. Statuses: create is
    invalid, duplicate or created; update and patch are not_found, invalid, updated or,
    where the body names another, free key, rekey_unsupported; with ``key_changes`` such a
    request copies the row to that key and is copied. Delete is not_found or deleted;
    retrieve rows get exists_before only.
    """
    spark = validated.sparkSession
    key = F.when(F.col("op") == "create", F.col(spec.key)).otherwise(F.col("target_id"))
    # The raw body is not needed past validation; leaving it out keeps the shuffled rows narrow.
    reqs = validated.drop("content_type", "payload").withColumn("key", key)
    if not materialized:
        reqs = outputs.materialize(spark, reqs, "requests_checked")
    cuts = order_cuts(reqs, "seq")

    def mark(exists: bool) -> F.Column:
        return F.struct(F.lit(exists).alias("exists"), F.col("seq").alias("since"))

    marks = F.when((F.col("op") == "create") & F.col("is_valid"), mark(True)).when(F.col("op") == "delete", mark(False))
    keyed_reqs = reqs.where(F.col("key").isNotNull()).withColumn("mark", marks)
    stored = table.select(
        F.lit(MIN_SEQ).alias("seq"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("timestamp").alias("ts"),
        F.lit(None).cast("long").alias("actor"),
        F.lit("stored").alias("op"),
        F.col(spec.key).alias("target_id"),
        *spec.names,
        F.array(*[F.lit(f) for f in spec.names]).alias("set_fields"),
        F.lit(True).alias("is_valid"),
        F.array().cast(ERROR_TYPE).alias("errors"),
        F.col(spec.key).alias("key"),
    ).withColumn("mark", mark(True))
    # A probe asks whether the key a re-keying body names exists at that request.
    probes = reqs.where(_rekeys(spec)).select("seq", F.col(spec.key).alias("key"), F.lit("probe").alias("op"))
    rows = keyed_reqs.unionByName(stored).unionByName(probes, allowMissingColumns=True)
    carried = carry_last(rows, "key", "seq", cuts, ["mark"]).withColumns(
        {"exists_before": F.coalesce("mark_before.exists", F.lit(False)), "_since": F.coalesce("mark_before.since", F.lit(MIN_SEQ))}
    ).drop("mark", "mark_before")
    # Written once: the probe answers, the re-keys and the rest all read the same carried rows.
    carried = outputs.materialize(spark, carried, "requests_carried")
    if key_changes:
        carried = copies.count_copied_keys(carried, carried.where(_rekeys(spec) & F.col("is_valid")))
    carried = carried.drop("_since")

    probed = carried.where(F.col("op") == "probe").select("seq", F.col("exists_before").alias("body_taken"))
    main = carried.where(F.col("op") != "probe")
    rekey = main.where(_rekeys(spec)).join(probed, "seq", "left")
    main = main.where(~_rekeys(spec)).withColumn("body_taken", F.lit(False)).unionByName(rekey)

    exists, is_rekey = F.col("exists_before"), _rekeys(spec)
    status = (
        F.when(F.col("op") == "stored", F.lit(None))
        .when(F.col("op") == "retrieve", F.when(exists, "found").otherwise("not_found"))
        .when(F.col("op") == "create", F.when(~F.col("is_valid"), "invalid").when(exists, "duplicate").otherwise("created"))
        .when(F.col("op") == "delete", F.when(exists, "deleted").otherwise("not_found"))
        .when(~exists, "not_found")
        .when(~F.col("is_valid") | (is_rekey & F.col("body_taken")), "invalid")
        .when(is_rekey, "copied" if key_changes else "rekey_unsupported")
        .otherwise("updated")
    )
    unique = ((F.col("op") == "create") & ~F.col("is_valid") & exists) | (
        (F.col("op") != "create") & is_rekey & F.col("body_taken") & exists
    )
    taken = F.array(F.struct(F.lit(spec.key).alias("field"), F.lit("unique").alias("code")))
    errors = F.when(unique, F.array_sort(F.array_union(F.col("errors"), taken))).otherwise(F.col("errors"))
    keyed = main.withColumn("status", status).withColumn("errors", errors.cast(ERROR_TYPE)).drop("body_taken")
    keyless = reqs.where(F.col("key").isNull()).withColumns(
        {"exists_before": F.lit(False), "status": F.when(F.col("op") == "create", "invalid").otherwise("not_found")}
    )
    return ChangeLog(spec=spec, keyed=keyed, keyless=keyless, cuts=cuts)


def apply_changes(table: DataFrame, requests: DataFrame, spec: TableSpec, out_dir: str) -> DataFrame:
    """Keep a declared table current: apply a raw request log to its stored rows.

    ``table`` has the declared fields. ``requests`` has seq, received_at, ts, actor, op,
    target_id, content_type and payload. Writes the new table, every request's outcome and
    the errors of invalid ones under ``out_dir``, and returns the new table read back.
    """
    spark = requests.sparkSession
    validated = validated_requests(requests, ("create", "update", "patch", "delete"), spec).drop("content_type", "payload")
    log = classify(table, outputs.materialize(spark, validated, f"{spec.name}_validated"), spec, materialized=True)
    return write_results(log, log.final_table(), out_dir)


def write_results(log: ChangeLog, final: DataFrame, out_dir: str) -> DataFrame:
    """Write ``outcomes``, ``errors`` and ``table`` under ``out_dir``; return the table read back."""
    spark = final.sparkSession
    outputs.write_parquet(log.outcomes(), f"{out_dir}/outcomes")
    invalid = spark.read.parquet(f"{out_dir}/outcomes").where(F.col("status") == "invalid")
    outputs.write_parquet(invalid.select("seq", "op", "id", F.inline("errors")), f"{out_dir}/errors")
    return outputs.write_and_read_back(spark, final, f"{out_dir}/table", log.spec.schema(), sort_by=log.spec.key)
