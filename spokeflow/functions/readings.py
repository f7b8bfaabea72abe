"""Strict parsing of string columns into dates, integers and numbers.

Leading and trailing spaces are ignored; any other malformed input returns null instead of raising.
Spark's casts are too lenient (they accept tabs, ``NaN`` or ``5d``), so values are validated against
a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{8}"
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _if_matches(column: str, pattern: str, value_sql: str) -> str:
    return rf"CASE WHEN `{column}` RLIKE r'\A *+{pattern} *+\z' THEN {value_sql} END"


def read_date(column: str) -> Column:
    """Parse a valid calendar date in yyyyMMdd format."""
    iso_date_sql = f"overlay(overlay(trim(`{column}`), '-', 5, 0), '-', 8, 0)"
    return F.expr(_if_matches(column, _DATE, f"try_cast({iso_date_sql} AS date)"))


def read_integer(column: str) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.expr(_if_matches(column, _INTEGER, f"try_cast(`{column}` AS int)"))


def read_number(column: str) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    value_sql = _if_matches(column, _NUMBER, f"try_cast(`{column}` AS double)")
    return F.expr(f"nullif(nullif({value_sql}, double('inf')), double('-inf'))")


def with_parsed_columns(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add columns like ``withColumns``, without downstream filters re-evaluating them.

    Predicate pushdown copies projected expressions into the filter. A single-row generator acts
    as a pushdown barrier, so each value is parsed only once.
    """
    fields = [expression.alias(name) for name, expression in expressions.items()]
    passthrough_columns = [column for column in df.columns if column not in expressions]
    return df.select(*passthrough_columns, F.inline(F.array(F.struct(*fields))))
