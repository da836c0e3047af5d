"""Declared table specs: the key and, per field, its type and rules.

A spec drives parsing, validation, writes and audits, so books and students share
one code path and users can declare tables of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_SPARK_TYPES = {"int": T.LongType(), "text": T.StringType(), "date": T.DateType()}


@dataclass(frozen=True)
class FieldSpec:
    """One declared field.

    kind is 'int' (64-bit integer), 'text' or 'date'. A required field must be sent
    on create and full update; a nullable one accepts JSON null; allow_blank stores
    an empty or all-whitespace text as ''. max_length counts code points after
    stripping; None means no limit is enforced.
    """

    name: str
    kind: str
    required: bool = True
    nullable: bool = False
    allow_blank: bool = False
    max_length: int | None = None
    stored_max_length: int | None = None

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: its key field name and its fields in declared order."""

    name: str
    key: str
    fields: tuple[FieldSpec, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def value_fields(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.name != self.key)

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, f.spark_type, f.nullable and f.name != self.key) for f in self.fields]
        )


# Books: all three fields required and never blank. The declared 200-character limit
# is stored in the schema but the write path never enforced it.
BOOKS = TableSpec(
    "book",
    "id",
    (
        FieldSpec("id", "int"),
        FieldSpec("title", "text", stored_max_length=200),
        FieldSpec("authour", "text", stored_max_length=200),
    ),
)

# Students: names are limited to 20 code points on input; last_name and dob are optional.
STUDENTS = TableSpec(
    "student",
    "id",
    (
        FieldSpec("id", "int"),
        FieldSpec("first_name", "text", max_length=20),
        FieldSpec("last_name", "text", required=False, nullable=True, allow_blank=True, max_length=20),
        FieldSpec("dob", "date", required=False, nullable=True),
    ),
)
