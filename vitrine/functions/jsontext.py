"""JSON values that keep what typed parsing loses: number text, member order and repeated names."""

from __future__ import annotations

import json
from typing import Any


class Number(str):
    """A number as it stands in the text."""


class Members(list):
    """The (name, value) pairs of an object in text order."""


def _no_constant(token: str) -> None:
    raise ValueError(f"{token} is not JSON")


def parse(text: str | None) -> Any:
    """The value of a strict JSON text; None for null and for anything that is not JSON."""
    try:
        return json.loads(text or "", parse_int=Number, parse_float=Number, parse_constant=_no_constant, object_pairs_hook=Members)
    except (ValueError, RecursionError):
        return None


def readable(text: str) -> str:
    """The text with half surrogate pairs, which UTF-8 cannot hold, replaced."""
    return text.encode("utf-8", "replace").decode()


def compact(value: Any) -> str:
    """JSON text without insignificant white space."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, Members):
        return "{" + ",".join(f"{compact(name)}:{compact(v)}" for name, v in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return readable(json.dumps(value, ensure_ascii=False))


def leaves(members: Members, prefix: str = "") -> dict[str, str]:
    """Dotted name and JSON text of everything in an object that is not an object itself; the last of a name counts."""
    found = {}
    for name, value in members:
        found |= leaves(value, f"{prefix}{name}.") if isinstance(value, Members) else {readable(prefix + name): compact(value)}
    return found
