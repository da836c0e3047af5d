"""Column-level cleaning and coercion rules, shared by every validation job."""

from rowkeep.functions.fields import (
    FIELD_TYPE,
    check_date,
    check_int,
    check_text,
    strip_whitespace,
)

__all__ = ["FIELD_TYPE", "check_date", "check_int", "check_text", "strip_whitespace"]
