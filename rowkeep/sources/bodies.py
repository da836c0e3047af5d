"""Request bodies: JSON and URL-encoded forms, parsed into one map of fields per request.

Each request keeps one row. parse_bodies adds:

- ``body_format``: 'form' for application/x-www-form-urlencoded, else 'json';
- ``body_error``: 'parse_error' or 'not_an_object' for a bad JSON body, else null;
- ``fields``: map<name, struct<kind, raw>>, the body's top-level fields.

JSON kinds are told apart with Spark's VARIANT type (absent is a missing key, JSON
null has the VOID type, and strings, numbers and booleans keep their types), and the
raw text of each value comes from ``from_json`` into map<string,string>. Keeping
one row per request means validation needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowkeep.functions.fields import FIELD_TYPE

FORM_MEDIA_TYPE = "application/x-www-form-urlencoded"

# The body is parsed inside a two-element array with this sentinel after it, so that
# trailing text after the JSON value makes the whole text invalid (Spark's parser
# would otherwise ignore it).
_SENTINEL = "\u0000end-of-body"


def is_form(content_type: Column) -> Column:
    """True when the media type, before any ';', trimmed and case-insensitive, is a URL-encoded form."""
    media = F.lower(F.trim(F.substring_index(content_type, ";", 1)))
    return F.coalesce(media == FORM_MEDIA_TYPE, F.lit(False))


def _json_kind(variant_type: Column) -> Column:
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


# A number outside strings, behind all that precedes it since the last one.
_JSON_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _json_columns(payload: Column) -> dict[str, Column]:
    """Parse a JSON body once: the sentinel-wrapped variant and the map of raw value texts."""
    return {
        "_wrapped": F.try_parse_json(F.concat(F.lit("["), payload, F.lit('\n,"\\u0000end-of-body"]'))),
        # Numbers are read as strings, which keeps their text as it was sent.
        # from_json keeps a repeated key twice; rebuilding the map keeps its last value.
        "_raws": F.map_from_entries(F.map_entries(F.from_json(F.regexp_replace(payload, _JSON_NUMBER, '$1"$2"'), "map<string,string>"))),
    }


def strict_json(text: Column) -> Column:
    """The JSON value of a text as a VARIANT, or null unless the whole text is one valid JSON value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"\\u0000end-of-body"]')))
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def _json_parts(wrapped: Column, raws: Column) -> tuple[Column, Column]:
    """(body_error, fields) for a JSON body, from the columns of _json_columns."""
    well_formed = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    root = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = F.schema_of_variant(root).startswith("OBJECT")
    body_error = F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("parse_error")).when(
        ~is_object, F.lit("not_an_object")
    )
    types = F.transform_values(
        F.try_variant_get(wrapped, "$[0]", "map<string,variant>"), lambda _, v: F.schema_of_variant(v)
    )
    fields = F.map_zip_with(
        types,
        raws,
        lambda _, vt, raw: F.struct(
            _json_kind(vt).alias("kind"),
            F.when(_json_kind(vt).isin("string", "number", "boolean"), raw).alias("raw"),
        ),
    )
    return body_error, F.when(body_error.isNull(), fields)


def form_decode(text: Column) -> Column:
    """Decode one form name or value: '+' is a space, then %XX escapes decode as UTF-8.

    Runs of escapes decode together, so multi-byte characters survive; a '%' not
    followed by two hex digits is left as it is, and invalid UTF-8 becomes U+FFFD.
    """
    tokens = F.regexp_extract_all(
        F.replace(text, F.lit("+"), F.lit(" ")), F.lit(r"(?:%[0-9A-Fa-f]{2})+|%|[^%]+"), 0
    )
    decoded = F.transform(
        tokens,
        lambda t: F.when(t.rlike(r"\A%[0-9A-Fa-f]{2}"), F.call_function("try_url_decode", t)).otherwise(t),
    )
    return F.array_join(decoded, "")


def _form_fields(payload: Column) -> Column:
    """Fields of a form body: split on '&', skip empty pieces, split each at its first '='."""
    pieces = F.filter(F.split(payload, "&"), lambda p: p != "")
    entries = F.transform(
        pieces,
        lambda p: F.struct(
            form_decode(F.substring_index(p, "=", 1)).alias("key"),
            F.struct(
                F.lit("string").alias("kind"),
                F.when(F.instr(p, "=") > 0, form_decode(F.substr(p, F.instr(p, "=") + 1)))
                .otherwise(F.lit(""))
                .alias("raw"),
            ).alias("value"),
        ),
    )
    # With the LAST_WIN map-key policy (rowkeep.configure), a repeated name keeps its last value.
    return F.map_from_entries(entries)


def parse_bodies(df: DataFrame, payload: str = "payload", content_type: str = "content_type") -> DataFrame:
    """Add body_format, body_error and fields (see the module docstring) to each request row.

    The JSON text is parsed in its own projection, so every later reference reads
    the parsed columns instead of parsing again.
    """
    form = is_form(F.col(content_type))
    body = F.col(payload)
    json_body = body.isNotNull() & ~form
    staged = df.withColumn("body_format", F.when(form, F.lit("form")).otherwise(F.lit("json"))).withColumns(
        {name: F.when(json_body, expr) for name, expr in _json_columns(body).items()}
    )
    json_error, json_fields = _json_parts(F.col("_wrapped"), F.col("_raws"))
    empty = F.create_map().cast(f"map<string,{FIELD_TYPE.simpleString()}>")
    is_json = F.col("body_format") == "json"
    return staged.withColumns(
        {
            "body_error": F.when(body.isNotNull() & is_json, json_error),
            "fields": F.coalesce(
                F.when(body.isNull(), empty).when(~is_json, _form_fields(body)).otherwise(json_fields),
                empty,
            ),
        }
    ).drop("_wrapped", "_raws")


def body_field_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per request and top-level field (field, kind, raw), plus bad-body rows.

    A bad JSON body gives one row with field 'non_field_errors', its error as kind
    and a null raw. ``parsed`` comes from parse_bodies. Rows come out of one
    generator, so the parsed columns are computed once per request.
    """
    entries = F.transform(
        F.map_entries("fields"),
        lambda e: F.struct(e["key"].alias("field"), e["value"]["kind"].alias("kind"), e["value"]["raw"].alias("raw")),
    )
    error = F.when(
        F.col("body_error").isNotNull(),
        F.array(
            F.struct(
                F.lit("non_field_errors").alias("field"),
                F.col("body_error").alias("kind"),
                F.lit(None).cast("string").alias("raw"),
            )
        ),
    ).otherwise(F.array().cast("array<struct<field:string,kind:string,raw:string>>"))
    return parsed.select(*keep, F.inline(F.concat(entries, error)))
