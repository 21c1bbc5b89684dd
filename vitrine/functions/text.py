"""Text Column helpers that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.jsonx import parse_again, strict_parse

# Characters removed from both ends of titles and labels: the Unicode
# White_Space property plus the information separators U+001C..U+001F,
# which is what Python's str.strip() removes.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\\z"

# Ledger names are written line by line; only these characters pad them.
_LINE_PAD_PATTERN = "^[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; NULL stays NULL."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def strip_line_padding(c: Column | str) -> Column:
    """Strip spaces, tabs, carriage returns and newlines from both ends."""
    return F.regexp_replace(_col(c), _LINE_PAD_PATTERN, "")


def first_stripped(arr: Column | str) -> Column:
    """First element of an array, stripped; NULL for a NULL or empty array."""
    return strip_ws(F.try_element_at(_col(arr), F.lit(1)))


def nan_to_null(c: Column | str) -> Column:
    """Missing numbers are NULL downstream: turn floating NaN into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_size(arr: Column | str) -> Column:
    """Number of elements (NULL elements count), 0 when the array is NULL."""
    return F.coalesce(F.size(_col(arr)), F.lit(0))


def distinct_size(arr: Column | str) -> Column:
    """Distinct elements compared exactly, a NULL element counting once; 0 when NULL."""
    return F.coalesce(F.size(F.array_distinct(_col(arr))), F.lit(0))


def matching_size(arr: Column | str, needle: str) -> Column:
    """Elements containing ``needle`` (case-sensitive); 0 when NULL or any element is NULL."""
    arr = _col(arr)
    return (
        F.when(arr.isNull() | F.exists(arr, lambda x: x.isNull()), F.lit(0))
        .otherwise(F.size(F.filter(arr, lambda x: x.contains(needle))))
    )


def non_empty(c: Column | str) -> Column:
    """True when the text is non-NULL and non-empty, never NULL."""
    return F.coalesce(F.length(_col(c)) > 0, F.lit(False))


def json_object_size(text: Column | str) -> Column:
    """Distinct keys of a strict JSON object text; 0 when NULL or anything else."""
    parsed = parse_again(_col(text), strict_parse(_col(text)))
    return F.coalesce(F.size(F.try_variant_get(parsed, "$", "map<string,variant>")), F.lit(0))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
