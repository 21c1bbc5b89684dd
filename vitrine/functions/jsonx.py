"""Typed access to parsed JSON values (Spark VARIANT).

A field of the wrong JSON type reads as NULL: a string where a number is
expected does not become a number, and a decimal where an integer is expected
is rejected. Integers are accepted where a double is expected.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FLOAT_TYPES = ("DOUBLE", "FLOAT")


def path_of(*keys: str) -> str:
    """JSON path of nested keys; keys may contain dots, spaces or quotes."""
    parts = []
    for k in keys:
        escaped = k.replace("\\", "\\\\").replace("'", "\\'")
        parts.append(f"['{escaped}']")
    return "$" + "".join(parts)


def field(v: Column, *keys: str) -> Column:
    """Variant at a nested path; NULL when a step is absent or not an object."""
    return F.try_variant_get(v, path_of(*keys), "variant")


def json_type(v: Column) -> Column:
    """Type name of a scalar variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID..."""
    return F.schema_of_variant(v)


def as_string(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return F.when(t == "STRING", F.variant_get(v, "$", "string"))


def as_double(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    numeric = t.isin(*_INTEGER_TYPES, *_FLOAT_TYPES) | t.startswith("DECIMAL")
    return F.when(numeric, F.variant_get(v, "$", "double"))


def as_long(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return F.when(t.isin(*_INTEGER_TYPES), F.variant_get(v, "$", "bigint"))


def as_boolean(v: Column, t: Column | None = None) -> Column:
    t = json_type(v) if t is None else t
    return F.when(t == "BOOLEAN", F.variant_get(v, "$", "boolean"))


def as_string_array(v: Column) -> Column:
    """Array of texts; NULL unless the value is a JSON array."""
    return F.try_variant_get(v, "$", "array<string>")


def as_key_text(v: Column) -> Column:
    """Identifier text: a string as is, a number as its decimal text."""
    return F.try_variant_get(v, "$", "string")


def strict_parse(text: Column) -> Column:
    """Parse strict JSON; NULL for invalid text, including trailing content.

    ``try_parse_json`` stops after the first complete value, so the text is put
    before its own length in an array: trailing content makes the array invalid,
    ends it before the length or moves the length from its place.
    """
    length = F.length(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), length, F.lit("]")))
    whole = F.try_variant_get(wrapped, "$[1]", "int").eqNullSafe(length) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(wrapped.isNotNull() & whole, F.variant_get(wrapped, "$[0]", "variant"))


def _canonical(text: str | None) -> str | None:
    """Strict JSON text re-serialised (repeated names keep their last value), else None."""
    if text is None:
        return None

    def reject_constant(token):
        raise ValueError(token)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (ValueError, RecursionError):
        return None
    try:
        return json.dumps(value, ensure_ascii=True, separators=(",", ":"), allow_nan=False)
    except ValueError:
        return None


canonical_json = F.udf(_canonical, StringType(), useArrow=False)


def parse_again(text: Column, parsed: Column) -> Column:
    """``parsed``, the strict parse of ``text``, completed by texts with repeated names.

    Spark's parser rejects objects with repeated names, which are valid JSON. Only
    the rows it rejected reach the Python helper, the others pass a NULL; a text
    that Python's strict parser accepts comes back with the last value of each
    repeated name and is parsed again.
    """
    return F.coalesce(parsed, strict_parse(canonical_json(F.when(parsed.isNull(), text))))
