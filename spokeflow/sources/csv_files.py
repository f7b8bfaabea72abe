"""Read CSV landing files into string columns.

Lines end in LF or CRLF. Fields may be double-quoted, with embedded quotes doubled, but cannot span
lines. Lines are split before decoding and parsing, so invalid bytes or malformed quoting affect
only their own line. Spark's CSV reader is not used on the files directly because it drops
space-only lines, cannot skip title lines, and fails the entire load on one mismatched header.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.schemas import build_string_schema
from spokeflow.session import temporary_settings
from spokeflow.sources.landing import Landing

_MAX_FIELDS = 4096
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "maxColumns": str(_MAX_FIELDS)}

# Required for Spark to support EUC-KR and replace undecodable bytes. They are read when the decode
# expression is resolved, so they only need to be set temporarily.
_DECODE_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# from_csv treats this as a line terminator. LF, which no line can contain, is its placeholder.
_PARSER_LINE_END = "\uffff"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_QUOTED_FIELD = r'(?<=\A|,)"(?:[^"]++|"")*+"'


def _decode_lines(lines: DataFrame, charset: str) -> DataFrame:
    """Decode the binary ``line`` column to a string, stripping the CR left by a CRLF."""
    line = F.col("line")
    length = F.octet_length(line) - (F.substring(line, -1, 1) == F.lit(b"\r")).cast(
        "int"
    )
    with temporary_settings(lines.sparkSession, _DECODE_SETTINGS):
        return lines.withColumn("line", F.decode(F.substring(line, 1, length), charset))


def field_count(line_col: str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    text = F.col(line_col)
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, _QUOTED_FIELD, "")
    ).otherwise(text)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def _truncate_excess_fields(line_col: str, limit: int) -> Column:
    """Truncate a line to ``limit`` fields if it could exceed the CSV parser's column limit."""
    truncated = F.regexp_extract(
        line_col, rf"\A(?:(?:{_QUOTED_FIELD})?+[^,]*+,?){{{limit}}}", 0
    )
    return F.when(F.octet_length(line_col) < _MAX_FIELDS, F.col(line_col)).otherwise(
        truncated
    )


def check_headers(
    landing: Landing, files: DataFrame, charset: str, header: Iterable[str]
) -> DataFrame:
    """Return (file_path, status) per file, where status is ``empty``, ``bad_header`` or ``ok``.

    The first line must contain exactly the ``header`` names, in order, ignoring surrounding spaces.
    """
    line = F.col("line")
    has_bom = F.substring(line, 1, len(_BYTE_ORDER_MARK)) == F.lit(_BYTE_ORDER_MARK)
    after_bom = F.substring(line, len(_BYTE_ORDER_MARK) + 1, F.octet_length(line))
    without_bom = F.when(has_bom, after_bom).otherwise(line)
    header_lines = landing.first_lines(files).withColumn("line", without_bom)
    header_pattern = ",".join(
        rf' *(?:\Q{name}\E|" *\Q{name}\E *") *' for name in header
    )
    status = (
        F.when(line.isNull(), "empty")
        .when(line.rlike(rf"\A{header_pattern}\z"), "ok")
        .otherwise("bad_header")
    )
    return _decode_lines(header_lines, charset).select(
        "file_path", status.alias("status")
    )


def read_lines(
    landing: Landing, files: DataFrame, charset: str, skip: int = 1
) -> DataFrame:
    """Read and decode non-empty lines as (file_path, line), skipping ``skip`` lines per file."""
    lines = landing.lines(files, skip).filter(
        ~F.col("line").isin(F.lit(b""), F.lit(b"\r"))
    )
    return _decode_lines(lines, charset)


def read_rows(
    landing: Landing,
    files: DataFrame,
    charset: str,
    columns: Sequence[str],
    skip: int = 1,
) -> DataFrame:
    """Parse each line from :func:`read_lines` into ``columns`` by position, keeping ``file_path``.

    Fields remain untrimmed strings. Empty or missing fields are null, and extra fields are dropped.
    """
    line_end = F.lit(_PARSER_LINE_END)
    placeholder = F.lit("\n")
    line = F.replace(
        _truncate_excess_fields("line", len(columns)), line_end, placeholder
    )
    fields = F.from_csv(line, build_string_schema(columns), _CSV_OPTIONS)
    parsed = read_lines(landing, files, charset, skip).select(
        "file_path", fields.alias("fields")
    )

    def extract_field(name: str) -> Column:
        field = F.col("fields")[name]
        return F.when(field != "", F.replace(field, placeholder, line_end)).alias(name)

    return parsed.select("file_path", *map(extract_field, columns))
