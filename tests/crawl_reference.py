"""Brute-force, single-process crawl bookkeeping for tests.

Rebuilds the category tree, listing page status, pagination stops and
finished nodes from plain Python rows, sharing only the HTML extraction with
the library, so the Spark jobs' joins, windows and roll-ups are checked
against an independent implementation.
"""

from __future__ import annotations

import re

from vitrine.functions.html import parse_page

HOST = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)")
SUFFIX = re.compile(r"\?page=([1-9][0-9]*)$")
LINE_PAD = " \t\r\n"


def latest(pages):
    best = {}
    for p in pages:
        key = (p["fetched_at"], p["page_id"])
        if p["url"] not in best or key > (best[p["url"]]["fetched_at"], best[p["url"]]["page_id"]):
            best[p["url"]] = p
    return best


def good(p):
    return p is not None and p["status"] is not None and 200 <= p["status"] <= 299 \
        and p["html"] is not None


def tree(pages):
    last = latest(pages)
    edges = []
    hosts = {HOST.match(u).group(1) for u in last if HOST.match(u)}
    for host in sorted(hosts):
        home = last.get(host + "/")
        if not good(home):
            continue
        for i, h in enumerate(parse_page(home["html"])["group_links"], 1):
            edges.append((host, "group_categories", "/", i, h))
    for level, child, field in (("group_categories", "categories", "category_links"),
                                ("categories", "sub_categories", "filter_links")):
        parents = {(e[0], e[4]) for e in edges if e[1] == level}
        for host, href in sorted(parents):
            page = last.get(host + href)
            if good(page):
                for i, h in enumerate(parse_page(page["html"])[field], 1):
                    edges.append((host, child, href, i, h))
    return edges


def page_status(pages, edges, stored_names, max_pages=1000):
    last = latest(pages)
    subs = {(e[0], e[4]) for e in edges if e[1] == "sub_categories"}
    out = {}
    for url, p in last.items():
        m = SUFFIX.search(url)
        page = int(m.group(1)) if m else 1
        base = url[:m.start()] if m else url
        if m and page < 2:
            continue
        for host, href in subs:
            if host + href != base:
                continue
            name = f"{href[1:]}-page-{page}.json"
            status = p["status"]
            if page > max_pages:
                reason = "over_limit"
            elif name in stored_names:
                reason = "stored"
            elif status is None:
                reason = "transport_error"
            elif not 200 <= status <= 299:
                reason = "http_error"
            elif parse_page(p["html"])["no_results"] if p["html"] is not None else False:
                reason = "no_products"
            elif p["final_url"] is None or href not in p["final_url"]:
                reason = "redirected"
            else:
                reason = "ok"
            out[(host, href, page)] = (p["page_id"], reason)
    return out


def stops(status, edges):
    subs = {(e[0], e[4]) for e in edges if e[1] == "sub_categories"}
    result = {}
    for host, href in subs:
        page = 1
        while True:
            row = status.get((host, href, page))
            if row is None:
                result[(host, href)] = (page, "missing")
                break
            if row[1] not in ("ok", "stored"):
                result[(host, href)] = (page, row[1])
                break
            page += 1
    return result


def cutoff(status, stop):
    return {k: v[0] for k, v in status.items()
            if v[1] == "ok" and k[2] < stop[(k[0], k[1])][0]}


def finished(pages, edges, ledger, stop, max_pages=1000):
    last = latest(pages)
    recorded = {(r["level"], r["name"].strip(LINE_PAD)) for r in ledger}
    done = {}
    for (host, href), (page, reason) in stop.items():
        done[(host, "sub_categories", href)] = ("sub_categories", href) in recorded or \
            reason not in ("missing", "transport_error") or page > max_pages
    for level, child in (("categories", "sub_categories"), ("group_categories", "categories")):
        for host, _, _, _, href in [e for e in edges if e[1] == level]:
            page = last.get(host + href)
            kids = [(e[0], child, e[4]) for e in edges if e[1] == child and e[0] == host
                    and e[2] == href]
            http_error = page is not None and page["status"] is not None and \
                not 200 <= page["status"] <= 299
            done[(host, level, href)] = (level, href) in recorded or http_error or \
                (good(page) and all(done.get(k, False) for k in kids))
    return done, recorded


def new_ledger_rows(done, recorded):
    """(level, name) finished under all hosts that have it and not recorded."""
    return {(level, href) for _, level, href in done
            if all(ok for (_, lv, h), ok in done.items() if (lv, h) == (level, href))} - recorded
