"""rowkeep: validate raw records against a declared schema and keep keyed tables current, on Spark.

The library turns a log of write requests (JSON or form bodies) into a checked,
keyed table and a per-request report of what happened, using only DataFrame,
Spark SQL and Structured Streaming operators.
"""

from rowkeep.session import configure, get_or_create_session
from rowkeep.specs import BOOKS, STUDENTS, FieldSpec, TableSpec

__all__ = ["BOOKS", "STUDENTS", "FieldSpec", "TableSpec", "configure", "get_or_create_session"]
