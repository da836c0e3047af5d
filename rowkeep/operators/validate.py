"""Validation of parsed request bodies against a table spec.

One select per batch, no shuffle: every field is checked with the rules in
rowkeep.functions, and the failures are gathered into an ordered error list.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.functions.fields import check_date, check_int, check_text
from rowkeep.specs import BOOKS, STUDENTS, FieldSpec, TableSpec
from rowkeep.sources.bodies import parse_bodies

ERROR_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("code", T.StringType())])
)
NON_FIELD = "non_field_errors"


def check_field(field: Column, spec: FieldSpec, is_form: Column) -> Column:
    """struct<value, codes> for one present field under its spec."""
    if spec.kind == "int":
        return check_int(field, spec)
    if spec.kind == "date":
        return check_date(field, spec, is_form)
    return check_text(field, spec)


def _tagged(codes: Column, name: str) -> Column:
    return F.transform(codes, lambda c: F.struct(F.lit(name).alias("field"), c.alias("code")))


def validate(parsed: DataFrame, spec: TableSpec, partial: Column | None = None) -> DataFrame:
    """Check each request's fields; ``parsed`` comes from parse_bodies.

    Adds one column per field with its cleaned value (null where not set or
    failing), ``set_fields`` (present fields that passed, in declared order),
    ``errors`` (one {field, code} per failure, sorted by field then code),
    ``is_valid``, and ``_sent_<field>`` flags for fields that are present in the
    body. An absent required field is 'required' unless ``partial`` is true for the
    row (a patch). A bad body has only its non_field_errors entry and no values.
    """
    partial = F.lit(False) if partial is None else F.coalesce(partial, F.lit(False))
    is_form = F.col("body_format") == "form"
    bad_body = F.col("body_error").isNotNull()
    names = spec.names
    # Stage the work in projections (field lookup, then checks, then results) so each
    # lookup and check is computed once per row and read by reference afterwards.
    out = parsed.withColumns(
        {f"_sent_{n}": F.element_at(F.col("fields"), F.lit(n)).isNotNull() & ~bad_body for n in names}
    ).withColumns({f"_f_{n}": F.when(F.col(f"_sent_{n}"), F.element_at(F.col("fields"), F.lit(n))) for n in names})
    out = out.withColumns({f"_r_{f.name}": check_field(F.col(f"_f_{f.name}"), f, is_form) for f in spec.fields})
    codes = {}
    for f in spec.fields:
        missing = F.when(~bad_body & F.lit(f.required) & ~partial, F.array(F.lit("required"))).otherwise(
            F.array().cast("array<string>")
        )
        codes[f.name] = F.when(F.col(f"_sent_{f.name}"), F.col(f"_r_{f.name}.codes")).otherwise(missing)
    out = out.withColumns({f"_codes_{n}": c for n, c in codes.items()})
    # Most requests have no errors, so their list is gathered and sorted only where there are some.
    failed = reduce(or_, [F.size(F.col(f"_codes_{n}")) > 0 for n in names])
    errors = (
        F.when(bad_body, F.array(F.struct(F.lit(NON_FIELD).alias("field"), F.col("body_error").alias("code"))))
        .when(failed, F.array_sort(F.concat(*[_tagged(F.col(f"_codes_{n}"), n) for n in names])))
        .otherwise(F.array().cast(ERROR_TYPE))
    )
    ok = {n: F.col(f"_sent_{n}") & (F.size(F.col(f"_codes_{n}")) == 0) for n in names}
    out = out.withColumns({n: F.when(ok[n], F.col(f"_r_{n}.value")) for n in names}).withColumns(
        {
            "errors": errors.cast(ERROR_TYPE),
            "set_fields": F.array_compact(F.array(*[F.when(ok[n], F.lit(n)) for n in names])),
        }
    )
    out = out.withColumn("is_valid", F.size("errors") == 0)
    return out.drop(*[f"_{p}_{n}" for n in names for p in ("f", "r", "codes")])


def validate_book_posts(posts: DataFrame) -> DataFrame:
    """Validate distinct book submissions: seq, id, title, authour, is_valid, errors (and set_fields)."""
    return validate(parse_bodies(posts), BOOKS)


def validate_student_requests(requests: DataFrame) -> DataFrame:
    """Validate distinct create, update and patch requests; a patch checks only what it sends."""
    return validate(parse_bodies(requests), STUDENTS, partial=F.col("op") == "patch")


def error_rows(validated: DataFrame, keep: list[str]) -> DataFrame:
    """One row per request, field and code of every failure.

    An outer generator, since Spark turns a plain one into a filter on the size of ``errors``,
    which then repeats the whole parse and all checks many times over for each request.
    """
    return validated.select(*keep, F.inline_outer("errors")).where(F.col("field").isNotNull())
