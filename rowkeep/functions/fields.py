"""Per-field rules as Column expressions.

Every check takes a parsed field, a struct<kind, raw> (null when the field
is absent), and returns a struct<value, codes>: the typed value when the field
passes, and the list of failing rule codes (empty when it passes). Everything here
is a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowkeep.specs import FieldSpec

# A parsed body field: the JSON kind (string, number, boolean, null, array, object)
# and its raw text as it was sent.
FIELD_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

# The whitespace stripped from text: the 29 characters Python's str.isspace accepts
# (ASCII tab to carriage return, the separators U+001C to U+001F, space, U+0085,
# no-break space, U+1680, U+2000 to U+200A, the line and paragraph separators,
# U+202F, U+205F and the ideographic space).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# An integer: optional sign, ASCII digits, and optionally a '.' followed only by zeros.
_INTEGER = r"\A([+-]?[0-9]+)(?:\.0*)?\z"

# A date: four-digit year (not 0000), then one- or two-digit month and day.
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_NUL = "\u0000"



def _empty_codes() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (no regular expression involved)."""
    return F.btrim(text, F.lit(WHITESPACE))


def _codes(*pairs: tuple[Column, str]) -> Column:
    found = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))
    return F.when(reduce(or_, [cond for cond, _ in pairs], F.lit(False)), found).otherwise(_empty_codes())


def _result(value: Column, codes: Column, value_type: T.DataType) -> Column:
    codes = F.coalesce(codes, _empty_codes())
    return F.struct(
        F.when(F.size(codes) == 0, value).cast(value_type).alias("value"),
        codes.alias("codes"),
    )


def check_text(field: Column, spec: FieldSpec) -> Column:
    """Text rule: strings and numbers are accepted as text, then stripped and checked.

    Codes, in rule order: null (JSON null on a non-nullable field), invalid
    (boolean, array or object), blank (empty after stripping, unless blanks are
    allowed), max_length (more code points than allowed), and
    null_characters_not_allowed (contains U+0000). The last two can both apply.
    """
    kind, raw = field["kind"], field["raw"]
    stripped = strip_whitespace(raw)
    is_blank = stripped == ""
    text_codes = _codes(
        *(
            ([(F.length(stripped) > spec.max_length, "max_length")] if spec.max_length else [])
            + [(F.instr(stripped, _NUL) > 0, "null_characters_not_allowed")]
        )
    )
    codes = (
        F.when(kind == "null", _empty_codes() if spec.nullable else F.array(F.lit("null")))
        .when(kind.isin("boolean", "array", "object"), F.array(F.lit("invalid")))
        .when(is_blank, _empty_codes() if spec.allow_blank else F.array(F.lit("blank")))
        .otherwise(text_codes)
    )
    value = F.when(kind == "null", F.lit(None)).when(is_blank, F.lit("")).otherwise(stripped)
    return _result(value, codes, T.StringType())


def check_int(field: Column, spec: FieldSpec) -> Column:
    """Integer rule: a string or number whose text is an integer that fits 64 bits.

    Whitespace is stripped first; a sign, leading zeros and an all-zero fraction
    are allowed. JSON null gives 'null' unless the field is nullable; anything else
    that is not such an integer gives 'invalid'.
    """
    kind, raw = field["kind"], field["raw"]
    digits = F.regexp_extract(strip_whitespace(raw), _INTEGER, 1)
    value = F.when(kind.isin("string", "number") & (digits != ""), digits.try_cast("bigint"))
    codes = (
        F.when(kind == "null", _empty_codes() if spec.nullable else F.array(F.lit("null")))
        .when(value.isNull(), F.array(F.lit("invalid")))
        .otherwise(_empty_codes())
    )
    return _result(value, codes, T.LongType())


def check_date(field: Column, spec: FieldSpec, is_form: Column) -> Column:
    """Date rule: exactly YYYY-M-D text (one- or two-digit month and day) forming a real date.

    JSON null and an empty form value are a null date on a nullable field. Numbers,
    booleans, surrounding spaces, a time part and impossible dates are 'invalid'.
    """
    kind, raw = field["kind"], field["raw"]
    empty_form = is_form & (raw == "")
    value = F.when((kind == "string") & raw.rlike(_DATE), raw.try_cast("date"))
    null_ok = (kind == "null") | empty_form
    codes = (
        F.when(null_ok, _empty_codes() if spec.nullable else F.array(F.lit("null")))
        .when(value.isNull(), F.array(F.lit("invalid")))
        .otherwise(_empty_codes())
    )
    return _result(F.when(~null_ok, value), codes, T.DateType())
