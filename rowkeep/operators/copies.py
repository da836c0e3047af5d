"""Key changes anywhere in a change log: which keys exist through them, and what their rows hold.

An update or patch that names a free key copies the addressed row to it. Whether it
succeeds depends on whether the addressed row exists, which may itself be a copy, made by
an earlier request. So copies are settled in rounds:

* between two requests that settle a key for certain (a valid create or a delete), a key
  that is gone comes back at its first successful copy. The first round takes copies of
  rows that exist for certain, each later one those of keys that the round before brought
  back or brought back earlier. There are as many rounds as the longest chain of copies
  through such keys, and each is a join and an aggregate over the key changes alone;
* a copy inherits the fields that its request does not set. Each copy points to the copy
  that its source was made by, if it was; pointers are followed two, four, eight steps at a
  time until they end at a row that was stored or created.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowkeep.operators.carry import carry_last
from rowkeep.sources.outputs import materialize

if TYPE_CHECKING:
    from rowkeep.operators.changes import ChangeLog


def _first_copies(changes: DataFrame) -> DataFrame:
    """When each missing key first comes back as a copy: one row (key, _since, first).

    ``changes`` has, per key change, its seq and for both keys the key, whether it exists for
    certain and since when (``source``, ``copy``).
    """
    spark = changes.sparkSession
    free = materialize(spark, changes.where(~F.col("copy.exists_before")), "key_changes")

    def firsts(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("copy.key").alias("key"), F.col("copy._since").alias("_since")).agg(F.min("seq").alias("first"))

    waiting = free.where(~F.col("source.exists_before"))
    fresh = materialize(spark, firsts(free.where("source.exists_before")), "copied_keys")
    known = fresh
    while not fresh.isEmpty():
        now = fresh.select(F.struct("key", "_since").alias("at"), "first")
        found = firsts(waiting.join(now, F.struct("source.key", "source._since") == F.col("at")).where(F.col("first") < F.col("seq")))
        earlier = found.join(known.withColumnRenamed("first", "before"), ["key", "_since"], "left").where("before is null or first < before")
        fresh = materialize(spark, earlier.drop("before"), "copied_keys")
        known = materialize(spark, known.unionByName(fresh).groupBy("key", "_since").agg(F.min("first").alias("first")), "copied_keys")
    return known


def count_copied_keys(carried: DataFrame, key_changes: DataFrame) -> DataFrame:
    """Set ``exists_before`` also where a key exists through a copy.

    ``carried`` has ``exists_before`` and ``_since`` by creates and deletes alone, with a
    'probe' row for the new key of each of the valid ``key_changes``.
    """
    state = F.struct("key", "exists_before", "_since")
    copy = carried.where(F.col("op") == "probe").select("seq", state.alias("copy"))
    first = _first_copies(key_changes.select("seq", state.alias("source")).join(copy, "seq"))
    # Rows whose key exists for certain need no look-up.
    gone = carried.where(~F.col("exists_before")).join(first, ["key", "_since"], "left")
    gone = gone.withColumn("exists_before", F.coalesce(F.col("first") < F.col("seq"), F.lit(False))).drop("first")
    return carried.where("exists_before").unionByName(gone)


def lineage(log: ChangeLog) -> DataFrame:
    """The table after a log with key changes, and where each of its rows comes from.

    Adds to the declared fields ``origin``, the key of the stored or created row that this
    one descends from and the seq that created it (null if stored), ``generation``, the
    number of copies between them, and ``copied_seq``, the request that made this copy.
    """
    spec, values, spark = log.spec, log.values, log.keyed.sparkSession
    keyed = materialize(spark, log.keyed.where((F.col("op") == "stored") | F.col("status").isin("created", "updated", "deleted", "copied")), "changes_made")
    made = keyed.where("status = 'copied'")
    # A copy is a write to its new key, not to the one that it was made from.
    births = made.withColumns({"key": F.col(spec.key), "op": F.lit("copy")})
    events = keyed.where("status is null or status != 'copied'").unionByName(births)
    whole, copied = F.col("op").isin("stored", "create", "copy"), F.col("op") == "copy"
    given = F.col("op").isin("stored", "create")

    def written(field: str) -> F.Column:
        """A field's new value, if this row writes it; without a value where a copy inherits it."""
        own = given | F.array_contains("set_fields", field)
        return F.when(own | copied, F.struct(F.when(own, F.struct(F.col(field).alias("v"))).alias("own")))

    born = F.when(whole, F.struct("key", F.when(F.col("op") != "stored", F.col("seq")).alias("seq"), copied.alias("copied")))
    events = events.withColumns({"_born": born, **{f"_w_{f}": written(f) for f in values}})

    # What each copy found at its source; only keys that were copied from matter.
    asked = made.withColumns({"op": F.lit("ask"), "_born": F.lit(None).cast(events.schema["_born"].dataType)})
    asked = asked.withColumns({f"_w_{f}": F.lit(None).cast(events.schema[f"_w_{f}"].dataType) for f in values})
    sources = events.join(made.select("key").distinct(), "key", "left_semi").unionByName(asked)
    found = carry_last(sources, "key", "seq", log.cuts, ["_born", *[f"_w_{f}" for f in values]]).where("op = 'ask'")
    from_copy = F.col("_born_before.copied")
    copies = found.select(
        "seq",
        F.when(from_copy, F.col("_born_before.seq")).alias("parent"),
        F.when(~from_copy, F.struct("_born_before.key", "_born_before.seq")).alias("origin"),
        F.lit(1).cast("long").alias("generation"),
        *[F.when(F.array_contains("set_fields", f), F.struct(F.col(f).alias("v"))).otherwise(F.col(f"_w_{f}_before.own")).alias(f) for f in values],
    )
    copies = materialize(spark, copies, "copies")
    while not copies.where("parent is not null").isEmpty():
        above = copies.select(F.col("seq").alias("parent"), F.struct(*[c for c in copies.columns if c != "seq"]).alias("above"))
        joined = copies.join(above, "parent", "left")
        copies = materialize(
            spark,
            joined.select(
                "seq",
                F.col("above.parent").alias("parent"),
                F.coalesce("origin", "above.origin").alias("origin"),
                (F.col("generation") + F.coalesce("above.generation", F.lit(0))).alias("generation"),
                *[F.coalesce(f, f"above.{f}").alias(f) for f in values],
            ),
            "copies",
        )

    final = events.groupBy("key").agg(
        F.max_by("op", "seq").alias("_last"),
        F.max_by("_born", F.when(F.col("_born").isNotNull(), F.col("seq"))).alias("_born"),
        *[F.max_by(f"_w_{f}", F.when(F.col(f"_w_{f}").isNotNull(), F.col("seq"))).alias(f"_w_{f}") for f in values],
    ).where("_last != 'delete'").withColumn("copied_seq", F.when(F.col("_born.copied"), F.col("_born.seq")))
    final = final.join(copies.select(F.col("seq").alias("copied_seq"), F.struct("*").alias("copy")), "copied_seq", "left")
    rows = {spec.key: F.col("key")} | {f: F.coalesce(f"_w_{f}.own", f"copy.{f}")["v"] for f in values}
    return final.select(
        *[rows[n].alias(n) for n in spec.names],
        F.coalesce("copy.origin", F.struct("_born.key", "_born.seq")).alias("origin"),
        F.coalesce("copy.generation", F.lit(0).cast("long")).alias("generation"),
        "copied_seq",
    )
