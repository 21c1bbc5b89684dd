"""Brute-force, single-process rebuild of the product catalog for tests.

It follows the catalog rules directly on Python objects (strict JSON parsing,
typed field reads, first hit per objectID) so that the Spark job can be
compared with an independent implementation on small inputs.
"""

from __future__ import annotations

import json
import math

from vitrine.functions.payload import END_MARKER, ESCAPE_RULES, QUOTE_RULES, START_MARKER

WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
      + "".join(chr(c) for c in range(0x2000, 0x200B))
      + "\u2028\u2029\u202f\u205f\u3000")


def strip(s):
    return None if s is None else s.strip(WS)


def payload(raw):
    i = raw.find(START_MARKER)
    j = raw.rfind(END_MARKER)
    if i < 0 or j < 0 or j < i + len(START_MARKER):
        return None
    return raw[i + len(START_MARKER):j]


def repair(text):
    for a, b in QUOTE_RULES + ESCAPE_RULES:
        text = text.replace(a, b)
    return text


def _reject(token):
    raise ValueError(token)


def parse(raw, legacy):
    """(reason, hits) for one raw file."""
    text = payload(raw)
    if text is None:
        return "missing_marker", None
    if legacy:
        text = repair(text)
    try:
        doc = json.loads(text, parse_constant=_reject)
    except ValueError:
        return "invalid_json", None
    if not (isinstance(doc, list) and doc and isinstance(doc[0], dict)
            and isinstance(doc[0].get("hits"), list)):
        return "bad_shape", None
    return None, doc[0]["hits"]


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _str(v):
    return v if isinstance(v, str) else None


def _bool(v):
    return v if isinstance(v, bool) else None


def _arr(v):
    if not isinstance(v, list):
        return None
    return [x if (x is None or isinstance(x, str)) else json.dumps(x) for x in v]


def _get(h, *keys):
    cur = h
    for k in keys:
        if not isinstance(cur, dict) or k not in cur:
            return None
        cur = cur[k]
    return cur


def _field_array(h, parent, child):
    dotted = _arr(h.get(f"{parent}.{child}"))
    return dotted if dotted is not None else _arr(_get(h, parent, child))


SCALARS = [
    ("model_id", _int), ("article_id", _int), ("price", _num), ("vat_rate", _num),
    ("ecopart", _num), ("discount", _num), ("ranking_score_v1", _num), ("seller_name", _str),
    ("seller_country_id", _int), ("brand_name", _str), ("rating", _num), ("rating_count", _int),
    ("unit_type", _str), ("unit_price", _num), ("min_quantity", _num), ("models_count", _int),
    ("has_free_delivery", _bool), ("has_relay_delivery", _bool), ("has_1day_delivery", _bool),
    ("on_sale", _bool), ("indexable", _bool),
]


def product_row(h):
    if not isinstance(h, dict):
        h = {}
    oid = h.get("objectID")
    if isinstance(oid, bool):
        oid = "true" if oid else "false"
    elif isinstance(oid, (int, float)):
        oid = str(oid)
    elif oid is not None and not isinstance(oid, str):
        oid = json.dumps(oid, separators=(",", ":"))
    row = {"objectID": oid, "title": strip(_str(h.get("title")))}
    for name, reader in SCALARS:
        row[name] = reader(h.get(name))
    row["delivery_offers_min_fee"] = _num(_get(h, "delivery_offers", "min_fee", "as_float"))
    for lvl in ["l0", "l1", "l2", "last"]:
        arr = _field_array(h, "categories", lvl)
        row[f"categories_{lvl}"] = strip(arr[0]) if arr else None
        if lvl != "last":
            row[f"n_categories_{lvl}"] = len(set(arr)) if arr is not None else 0
    thumbs = h.get("thumbnails")
    row["n_thumbnails"] = len(thumbs) if isinstance(thumbs, list) else 0
    facet = h.get("catalog_attribute_facet")
    row["n_attributes"] = len(facet) if isinstance(facet, dict) else 0
    banner = _field_array(h, "banner", "categories")
    if banner is None or any(x is None for x in banner):
        row["n_topsales"] = 0
    else:
        row["n_topsales"] = sum(1 for x in banner if "topSales" in x)
    img = _str(h.get("brand_image_path"))
    row["has_brand_image"] = bool(img)
    return row


def first_landings(rows):
    """rows: iterable of (file_name, raw, legacy, landed_at)."""
    best = {}
    for fn, raw, legacy, landed in rows:
        key = (landed, raw.encode("utf-8"))
        if fn not in best or key < best[fn][0]:
            best[fn] = (key, raw, legacy, landed)
    return {fn: (v[1], v[2], v[3]) for fn, v in best.items()}


def catalog(rows):
    """Expected catalog: {objectID: (source_file, hit_pos, product_row)}."""
    out = {}
    for fn, (raw, legacy, _landed) in first_landings(rows).items():
        reason, hits = parse(raw, legacy)
        if reason:
            continue
        for pos, h in enumerate(hits):
            r = product_row(h)
            key = (fn.encode("utf-8"), pos)
            cur = out.get(r["objectID"])
            if cur is None or key < (cur[0].encode("utf-8"), cur[1]):
                out[r["objectID"]] = (fn, pos, r)
    return out


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v
