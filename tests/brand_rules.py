"""Brute-force Python versions of the brand questions, over documents as dictionaries."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

ALIASES = {"ben": "ben & jerrys", "capri": "capri sun"}


def when(doc, key="dateScanned"):
    ms = (doc[key] or {}).get("$date")
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=ms // 1000)


def month(t):
    return t.replace(day=1, hour=0, minute=0, second=0)


def back(t, months):
    index = t.year * 12 + t.month - 1 - months
    year, m = index // 12, index % 12 + 1
    return t.replace(year=year, month=m, day=min(t.day, calendar.monthrange(year, m)[1]))


def catalogue(brands):
    first = {}
    for b in sorted(brands, key=lambda b: b["export_seq"]):
        first.setdefault(b["barcode"], b)
    return first


def named(item, cat, hidden="ITEM NOT FOUND"):
    brand = cat.get(item["barcode"])
    text = None if item["description"] == hidden else item["description"]
    name = brand["name"] if brand and brand["name"] is not None else None if text is None else text.split(" ")[0]
    return None if name is None else name.lower()


def ranks(counts):
    """``{key: rank}`` by count, largest first; ties share a rank and the next ones skip."""
    return {k: 1 + sum(o > n for o in counts.values()) for k, n in counts.items()}


def line_counts(receipts, brands):
    cat, out = catalogue(brands), defaultdict(Counter)
    for r in receipts:
        for item in r["rewardsReceiptItemList"] or [{"barcode": None, "description": None}]:
            out[month(when(r))][named(item, cat)] += 1
    return out


def history(receipts, brands):
    rows = []
    for m, counts in line_counts(receipts, brands).items():
        kept = {b: n for b, n in counts.items() if b not in (None, "deleted")}
        place = ranks(kept)
        rows += [(m, ALIASES.get(b, b), n, place[b]) for b, n in kept.items()]
    return rows


def ranking(receipts, brands):
    latest = month(max(when(r) for r in receipts))
    return [r for r in history(receipts, brands) if back(latest, 2) <= r[0] < latest]


def top_brands(receipts, brands):
    latest, rows = month(max(when(r) for r in receipts)), ranking(receipts, brands)
    recent, previous = ([r for r in rows if r[0] == back(latest, k)] for k in (1, 2))
    return [(b, rk, n, p_rk, p_n) for _, b, n, rk in recent if rk <= 5 for _, o, p_n, p_rk in previous if o == b]


def movement(receipts, brands):
    months = {}
    for m, counts in line_counts(receipts, brands).items():
        merged = Counter()
        for b, n in counts.items():
            if b not in (None, "deleted"):
                merged[ALIASES.get(b, b)] += n
        months[m] = merged, ranks(merged)
    return [
        (m, b, n, place[b], before.get(b), before[b] - place[b] if b in before else None)
        for m, (merged, place) in months.items()
        for before in [months.get(back(m, 1), (None, {}))[1]]
        for b, n in merged.items()
    ]


def cohort(users, receipts):
    first = {}
    for u in sorted(users, key=lambda u: u["export_seq"]):
        first.setdefault(u["_id"]["$oid"], u)
    since = back(max(when(r) for r in receipts), 6)
    return {i for i, u in first.items() if when(u, "createdDate") and when(u, "createdDate") >= since}


def top_group(users, receipts, brands, spend):
    members, cat, groups = cohort(users, receipts), catalogue(brands), Counter()
    for r in receipts:
        if r["userId"] in members:
            for i in r["rewardsReceiptItemList"] or []:
                word = None if i["description"] is None else i["description"].split(" ")[0]
                groups[i["barcode"], word] += float(r["totalSpent"] or 0) if spend else 1
    best = [(-n, name is None, name or "", n)
            for (code, word), n in groups.items()
            for name in [named({"barcode": code, "description": word}, cat, None)]]
    return [(None if none else name, n) for _, none, name, n in sorted(best)[:1]]


def branded(receipts, brands):
    """``(receipt, brand, price)`` of the lines that name a brand."""
    cat = catalogue(brands)
    for r in receipts:
        for i in r["rewardsReceiptItemList"] or []:
            name = named(i, cat)
            name = ALIASES.get(name, name)
            if name not in (None, "deleted"):
                yield r, name, Decimal(i["finalPrice"] or "0")


def totals(lines):
    receipts, users, spend = defaultdict(set), defaultdict(set), Counter()
    for key, r, price in lines:
        receipts[key].add(r["_id"]["$oid"])
        users[key].add(r["userId"])
        spend[key] += price
    return {k: (len(receipts[k]), len(users[k]), spend[k]) for k in receipts}


def monthly_scorecard(receipts, brands):
    found = totals(((month(when(r)), b), r, p) for r, b, p in branded(receipts, brands))
    place = {}
    for m in {m for m, _ in found}:
        place |= ranks({k: v[0] for k, v in found.items() if k[0] == m})
    return [(m, b, n, u, float(s), place[m, b], place.get((back(m, 1), b))) for (m, b), (n, u, s) in found.items()]


def new_user_scorecard(users, receipts, brands):
    members = cohort(users, receipts)
    found = totals((b, r, p) for r, b, p in branded(receipts, brands) if r["userId"] in members)
    by_spend, by_receipts = ranks({b: v[2] for b, v in found.items()}), ranks({b: v[0] for b, v in found.items()})
    return [(b, n, u, float(s), by_spend[b], by_receipts[b]) for b, (n, u, s) in found.items()]


def pairs(receipts, brands):
    baskets = defaultdict(set)
    for r, b, _ in branded(receipts, brands):
        baskets[r["_id"]["$oid"]].add(b)
    single = Counter(b for basket in baskets.values() for b in basket)
    both = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a < b)
    n = len(baskets)
    return [(a, b, k, single[a], single[b], k * n / (single[a] * single[b]))
            for (a, b), k in both.items() if 1000 * k >= n]


def share(receipts, brands):
    cat, counts = catalogue(brands), defaultdict(Counter)
    for r in receipts:
        for i in r["rewardsReceiptItemList"] or []:
            if i["barcode"] in cat:
                counts[month(when(r))][named(i, cat, None)] += 1
    return [(m, b, n, c.total(), n / c.total()) for m, c in counts.items() for b, n in c.items()]
