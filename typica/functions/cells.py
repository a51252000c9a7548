"""Codecs for wide-column cells stored as bytes.

A counter value is valid when, as UTF-8 text with surrounding white space
removed, it is an optional sign followed by ASCII digits and fits in a
signed 64-bit integer.  The checks are built-in expressions, so decoding
stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def text(col) -> Column:
    """Bytes reinterpreted as a string, without validation."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def counter_reason(value_col: str = "value") -> Column:
    """``not_utf8``, ``not_integer``, ``out_of_range`` or null for a good counter."""
    s = text(value_col)
    return (F.when(~F.is_valid_utf8(s), F.lit("not_utf8"))
            .when(~s.rlike(INTEGER_TEXT), F.lit("not_integer"))
            .when(counter_value(value_col).isNull(), F.lit("out_of_range")))


def counter_value(value_col: str = "value") -> Column:
    """The counter as bigint, or null when it is not a valid integer."""
    return F.expr(f"try_cast(regexp_extract(cast({value_col} as string), '{_sql(INTEGER_TEXT)}', 1) as bigint)")


def _sql(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def parse_center(text_col: Column) -> Column:
    """``[1.5  -2]`` or ``[1.5, -2]`` to ``array<double>``."""
    inner = F.trim(F.regexp_replace(text_col, r"[\[\]]", ""))
    parts = F.filter(F.split(inner, r"[\s,]+"), lambda x: x != "")
    return F.transform(parts, lambda x: x.cast("double"))
