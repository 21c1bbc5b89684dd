"""Listing payload helpers: cut the search-results JSON out of a page's
script text and repair the escapes of legacy files.

Legacy files hold the printed form of a list of script strings, so escape
sequences are literal backslash text. The repairs below are literal text
replacements applied in order; one replacement can create a later match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START_MARKER = '{"rawResults":'
END_MARKER = ',"state":{'

# Badly escaped double quotes are deleted, quote included (three, two, two, one
# and one backslashes before the quote, in this order); then an escaped
# apostrophe becomes a plain one.
QUOTE_RULES = [
    ('\\\\\\"', ""),
    ('\\\\"', ""),
    ('\\\\"', ""),
    ('\\"', ""),
    ('\\"', ""),
    ("\\'", "'"),
]

# Byte and code-point escape texts of legacy files and their replacements, in
# the order they are applied.
ESCAPE_RULES = [
    ("\\x80", ""),
    ("\\x81", ""),
    ("\\x82", "é"),
    ("\\x83", "â"),
    ("\\x84", ""),
    ("\\x85", "à"),
    ("\\x87", "ç"),
    ("\\x88", "à"),
    ("\\x89", ""),
    ("\\x8a", "è"),
    ("\\x8b", "_"),
    ("\\x8c", "_"),
    ("\\x8d", ""),
    ("\\x8e", ""),
    ("\\x8f", ""),
    ("\\x90", ""),
    ("\\x91", ""),
    ("\\x92", "'"),
    ("\\x93", ""),
    ("\\x94", ""),
    ("\\x95", ""),
    ("\\x96", ""),
    ("\\x97", ""),
    ("\\x98", ""),
    ("\\x99", ""),
    ("\\x9c", "oe"),
    ("\\x9d", "oe"),
    ("\\x9e", "u"),
    ("\\x9f", ""),
    ("\\xa0", " "),
    ("\\xad", ""),
    ("\\U001000b6", "'"),
    ("\\U0001fa91", "_"),
    ("\\U0010fc00", "_"),
    ("\\U0010fc07", "_"),
    ("\\U0010fc01", "_"),
    ("\\U0010fc04", "_"),
    ("\\U0010fc08", "_"),
    ("\\U0010fc09", "_"),
    ("\\U0010fc14", "_"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_slice(raw: Column | str, start: str = START_MARKER, end: str = END_MARKER) -> Column:
    """Text after the first ``start`` marker and before the last ``end`` marker.

    NULL when a marker is missing or the last end marker begins before the
    start marker ends. Positions are 1-based code point offsets.
    """
    raw = _col(raw)
    start_at = F.locate(start, raw)
    # Last occurrence of ``end``: first occurrence in the reversed text.
    rev_at = F.locate(end[::-1], F.reverse(raw))
    end_at = F.length(raw) - rev_at - F.lit(len(end)) + F.lit(2)
    body_from = start_at + F.lit(len(start))
    ok = (start_at > 0) & (rev_at > 0) & (end_at >= body_from)
    return F.when(ok, F.substring(raw, body_from, end_at - body_from))


def _replace_chain(text: Column, rules: list[tuple[str, str]]) -> Column:
    for search, repl in rules:
        text = F.replace(text, F.lit(search), F.lit(repl))
    return text


def quote_repair(text: Column | str) -> Column:
    """Delete badly escaped quotes and unescape apostrophes (literal, in order)."""
    text = _col(text)
    return F.when(text.contains("\\"), _replace_chain(text, QUOTE_RULES)).otherwise(text)


def escape_repair(text: Column | str) -> Column:
    """Replace the byte and code-point escape texts by fixed characters."""
    text = _col(text)
    return F.when(text.contains("\\"), _replace_chain(text, ESCAPE_RULES)).otherwise(text)


def repaired_payload(raw: Column | str, legacy: Column | str) -> Column:
    """Payload slice, repaired when the file is a legacy printed list."""
    sliced = payload_slice(raw)
    return F.when(_col(legacy), escape_repair(quote_repair(sliced))).otherwise(sliced)
