"""Audits of stored rows against today's field rules.

Stored rows can break rules that the write path never enforced (books) or that
tightened after the rows were written (student names, once allowed 200 characters).
An audit is a single aggregate: one count_if per rule, unpivoted to one row per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeep.functions.fields import strip_whitespace
from rowkeep.specs import TableSpec

_NUL = "\u0000"


def rule_checks(spec: TableSpec, stored_limits: bool = False) -> list[tuple[str, str, Column]]:
    """(field, code, broken) for each text rule of the spec.

    blank: empty after stripping, for fields that may not be blank. max_length:
    more code points than allowed, after stripping; with stored_limits, the
    declared storage limit counted on the value as stored. null_characters_not_allowed:
    contains U+0000. A null value breaks nothing.
    """
    checks = []
    for f in spec.value_fields:
        if f.kind != "text":
            continue
        value = F.col(f.name)
        if not f.allow_blank:
            checks.append((f.name, "blank", strip_whitespace(value) == ""))
        limit = f.stored_max_length if stored_limits else f.max_length
        if limit is not None:
            measured = value if stored_limits else strip_whitespace(value)
            checks.append((f.name, "max_length", F.length(measured) > limit))
        checks.append((f.name, "null_characters_not_allowed", F.instr(value, _NUL) > 0))
    return checks


def schema_audit(table: DataFrame, spec: TableSpec, stored_limits: bool = False) -> DataFrame:
    """One row per (field, code) rule with n_rows, the number of stored rows breaking it; zeros included."""
    checks = rule_checks(spec, stored_limits)
    counts = table.agg(
        *[F.count_if(F.coalesce(broken, F.lit(False))).alias(f"{name}|{code}") for name, code, broken in checks]
    )
    return counts.unpivot([], [f"{n}|{c}" for n, c, _ in checks], "rule", "n_rows").select(
        F.split_part("rule", F.lit("|"), F.lit(1)).alias("field"),
        F.split_part("rule", F.lit("|"), F.lit(2)).alias("code"),
        F.col("n_rows").cast("long"),
    )


def conformance(table: DataFrame, spec: TableSpec, stored_limits: bool = False) -> DataFrame:
    """Every stored row with problems (sorted 'field:code' entries) and conforms; values unchanged."""
    checks = rule_checks(spec, stored_limits)
    problems = F.array_sort(
        F.array_compact(
            F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(f"{n}:{c}")) for n, c, broken in checks])
        )
    )
    return table.select(*spec.names, problems.alias("problems")).withColumn(
        "conforms", F.size("problems") == 0
    )
