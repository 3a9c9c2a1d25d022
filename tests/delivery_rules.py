"""Brute-force Python versions of the delivery-line rules, row by row, used to check the
Spark jobs on small inputs."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

REQUIRED = {
    "users": [("_id", "$oid"), ("active",), ("createdDate", "$date"), ("role",)],
    "brands": [("_id", "$oid"), ("barcode",), ("cpg", "$id", "$oid")],
    "receipts": [("_id", "$oid"), ("userId",), ("createDate", "$date"), ("dateScanned", "$date"), ("rewardsReceiptStatus",)],
}
INTS = {"receipts": ["bonusPointsEarned", "purchasedItemCount"], "items": ["quantityPurchased", "userFlaggedQuantity"]}
DECS = {"receipts": ["pointsEarned", "totalSpent"], "items": ["finalPrice", "itemPrice", "discountedItemPrice", "userFlaggedPrice"]}
BOOLS = {"users": ["active"], "brands": ["topBrand"], "items": ["needsReview", "preventTargetGapPoints", "userFlaggedNewItem"]}
WS = " \t\n\x0b\x0c\r"


def clean(line: str) -> str:
    s = line.strip(WS)
    if s.startswith("["):
        s = s[1:]
    s = s.rstrip(",")
    if s.endswith("]"):
        s = s[:-1]
    return s.rstrip(",").strip(WS)


def blank(line: str) -> bool:
    return line.strip(WS) in ("", "[", "]")


def _reject_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse_object(text: str):
    try:
        v = json.loads(text, object_pairs_hook=_reject_dupes, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def _get(o, path):
    for p in path:
        if not isinstance(o, dict) or p not in o:
            return None
        o = o[p]
    return o


def _dec_ok(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return isinstance(v, str) and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v) is not None


def _int_ok(v):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, str):
        if not re.fullmatch(r"\s*[+-]?\d+(\.0*)?\s*", v):
            return False
        v = float(v)
    return v == int(v) and -(2**31) <= v < 2**31


def _bool_ok(v):
    return v is None or isinstance(v, bool) or (isinstance(v, str) and v.lower() in ("true", "false"))


def _values_ok(o, scope):
    return (all(_int_ok(o.get(f)) for f in INTS.get(scope, []))
            and all(_dec_ok(o.get(f)) for f in DECS.get(scope, []))
            and all(_bool_ok(o.get(f)) for f in BOOLS.get(scope, [])))


def classify(collection: str, line: str):
    o = parse_object(clean(line))
    if o is None:
        return "corrupt", None
    rid = _get(o, ("_id", "$oid"))
    rid = rid if isinstance(rid, str) else (json.dumps(rid) if rid is not None and not isinstance(rid, (dict, list)) else None)
    if any(_get(o, p) is None for p in REQUIRED[collection]):
        return "missing_key", rid
    ok = _values_ok(o, collection)
    if collection == "receipts":
        items = o.get("rewardsReceiptItemList")
        if isinstance(items, list):
            ok = ok and all(_values_ok(it, "items") for it in items if isinstance(it, dict))
    return ("ok" if ok else "bad_value"), rid


def repair(rows):
    return sorted((f, n, c, clean(l), parse_object(clean(l)) is not None) for f, n, c, l in rows if not blank(l))


def classify_all(rows):
    return sorted((f, n, c, *classify(c, l)) for f, n, c, l in rows if not blank(l))


def malformed(rows):
    out = Counter()
    for f, n, c, l in rows:
        t = l.strip(WS)
        if t in ("", "[", "]"):
            s = "blank"
        elif parse_object(t) is not None:
            s = "valid"
        elif parse_object(clean(l)) is not None:
            s = "repairable"
        else:
            s = "corrupt"
        out[(c, s)] += 1
    return sorted((c, s, n) for (c, s), n in out.items())


def presence(rows):
    present, nulls, totals = Counter(), Counter(), Counter()
    for f, n, c, l in rows:
        if blank(l):
            continue
        o = parse_object(clean(l))
        if o is None:
            continue
        totals[c] += 1
        for k, v in o.items():
            present[(c, k)] += 1
            nulls[(c, k)] += v is None
    return sorted((c, k, present[(c, k)], nulls[(c, k)], totals[c]) for (c, k) in present)


def array_files(rows):
    files = defaultdict(list)
    for f, n, c, l in rows:
        files[f].append((n, l))
    out, bad = [], []
    for f, ls in files.items():
        text = "\n".join(l for _, l in sorted(ls))
        try:
            v = json.loads(text, object_pairs_hook=_reject_dupes, parse_constant=_reject_constant)
        except ValueError:
            v = None
        if not isinstance(v, list):
            bad.append(f)
            continue
        for i, el in enumerate(v):
            rid = _get(el, ("_id", "$oid")) if isinstance(el, dict) else None
            out.append((f, i, rid if isinstance(rid, str) else None))
    return sorted(out), sorted(bad)


# ---------------------------------------------------------------- merges

import datetime as _dt


def _ts(ms):
    if ms is None:
        return None
    return _dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=ms // 1000)


def _num(v, kind):
    if v is None:
        return None
    if isinstance(v, str):
        v = float(v)
    return int(v) if kind == "int" else float(v)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _dflt(o, k, kind, default):
    return default if k not in o else _num(o[k], kind)


def _bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    return None


def base_receipts(docs):
    out = {}
    for d in docs:
        out[d["_id"]["$oid"]] = (
            d["_id"]["$oid"], d["userId"],
            d["bonusPointsEarned"] if d["bonusPointsEarned"] is not None else 0,
            d["bonusPointsEarnedReason"],
            *[_ts((d[k] or {}).get("$date")) for k in ("createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate")],
            _try_float(d["pointsEarned"], 0.0),
            _ts((d["purchaseDate"] or {}).get("$date")),
            d["purchasedItemCount"] if d["purchasedItemCount"] is not None else 0,
            d["rewardsReceiptStatus"],
            _try_float(d["totalSpent"], 0.0),
        )
    return out


def _try_float(v, default):
    try:
        return float(v) if v is not None else default
    except ValueError:
        return default


def delivered_receipt(o):
    return (
        o["_id"]["$oid"], _text(o.get("userId")),
        _dflt(o, "bonusPointsEarned", "int", 0), _text(o.get("bonusPointsEarnedReason")),
        *[_ts(_get(o, (k, "$date"))) for k in ("createDate", "dateScanned", "finishedDate", "modifyDate", "pointsAwardedDate")],
        _dflt(o, "pointsEarned", "dec", 0.0),
        _ts(_get(o, ("purchaseDate", "$date"))),
        _dflt(o, "purchasedItemCount", "int", 0),
        _text(o.get("rewardsReceiptStatus")),
        _dflt(o, "totalSpent", "dec", 0.0),
    )


def ok_objects(rows, collection):
    for f, n, c, l in sorted(rows):
        if c == collection and not blank(l) and classify(c, l)[0] == "ok":
            yield f, n, parse_object(clean(l))


def upsert_receipts(docs, rows):
    best = {rid: ((r[7] is not None, r[7] or _dt.datetime.min, 0, "", 0), r) for rid, r in base_receipts(docs).items()}
    for f, n, o in ok_objects(rows, "receipts"):
        r = delivered_receipt(o)
        key = (r[7] is not None, r[7] or _dt.datetime.min, 1, f, n)
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    return sorted(v[1] for v in best.values())


def upsert_users(user_docs, rows):
    base = {}
    for d in sorted(user_docs, key=lambda d: d["export_seq"]):
        uid = d["_id"]["$oid"]
        if uid not in base:
            base[uid] = (uid, d["active"], _ts((d["createdDate"] or {}).get("$date")), _ts((d["lastLogin"] or {}).get("$date")),
                         d["role"], d["signUpSource"], d["state"])
    out = dict(base)
    for f, n, o in ok_objects(rows, "users"):
        uid = o["_id"]["$oid"]
        if uid not in out:
            out[uid] = (uid, _bool(o.get("active")), _ts(_get(o, ("createdDate", "$date"))), _ts(_get(o, ("lastLogin", "$date"))),
                        _text(o.get("role")), _text(o.get("signUpSource")), _text(o.get("state")))
    return sorted(out.values(), key=lambda r: r[0])


def upsert_brands(brand_docs, rows):
    base = {}
    for d in sorted(brand_docs, key=lambda d: d["export_seq"]):
        if d["barcode"] not in base:
            base[d["barcode"]] = (d["barcode"], d["_id"]["$oid"], d["category"], d["categoryCode"],
                                  d["cpg"]["$id"]["$oid"], d["name"], bool(d["topBrand"]) if d["topBrand"] is not None else False, d["brandCode"])
    out = dict(base)
    for f, n, o in ok_objects(rows, "brands"):
        bc = _text(o.get("barcode"))
        if bc not in out:
            top = False if "topBrand" not in o else _bool(o["topBrand"])
            out[bc] = (bc, o["_id"]["$oid"], _text(o.get("category")), _text(o.get("categoryCode")),
                       _text(_get(o, ("cpg", "$id", "$oid"))), _text(o.get("name")), top, _text(o.get("brandCode")))
    return sorted(out.values(), key=lambda r: r[0])


def upsert_items(docs, rows):
    """Item lines after the merge, without ids: (receipt_id, barcode, description, final_price, quantity)."""
    won = {r[0]: r for r in upsert_receipts(docs, rows)}
    base = {d["_id"]["$oid"]: d for d in docs}
    delivered = {}
    for f, n, o in ok_objects(rows, "receipts"):
        delivered[(o["_id"]["$oid"], f, n)] = o
    best = {}
    for (rid, f, n), o in delivered.items():
        r = delivered_receipt(o)
        key = (r[7] is not None, r[7] or _dt.datetime.min, 1, f, n)
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, o)
    out = []
    for rid in won:
        b = base.get(rid)
        bkey = None if b is None else ((b["modifyDate"] or {}).get("$date") is not None,
                                        _ts((b["modifyDate"] or {}).get("$date")) or _dt.datetime.min, 0, "", 0)
        d = best.get(rid)
        if d is not None and (bkey is None or d[0] > bkey):
            items = d[1].get("rewardsReceiptItemList") or []
            out += [(rid, _text(i.get("barcode")), _text(i.get("description")), _num(i.get("finalPrice"), "dec"),
                     _num(i.get("quantityPurchased"), "int")) for i in items if isinstance(i, dict)]
        elif b is not None:
            out += [(rid, i["barcode"], i["description"], _try_float(i["finalPrice"], None), i["quantityPurchased"])
                    for i in (b["rewardsReceiptItemList"] or [])]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


# ---------------------------------------------------------------- whole files


def file_records(rows):
    """``(file, collection, record_no, text)`` of every record, however the file is framed."""
    files = defaultdict(list)
    for f, n, c, l in rows:
        files[f, c].append((n, l))
    for (f, c), ls in sorted(files.items()):
        ls.sort()
        try:
            whole = json.loads("\n".join(l for _, l in ls), object_pairs_hook=_reject_dupes, parse_constant=_reject_constant)
        except ValueError:
            whole = None
        texts = [json.dumps(e) for e in whole] if isinstance(whole, list) else [clean(l) for _, l in ls if not blank(l)]
        yield from ((f, c, i, t) for i, t in enumerate(texts, 1))


def as_lines(rows):
    """A delivery as one record a line, in the same order."""
    return [(f, i, c, t) for f, c, i, t in file_records(rows)]


def rejected_values(number, rows):
    """Needs rows whose files are not arrays, so that numbers are seen as written."""
    out = []

    def check(fields, test, expected, o, item_no, head):
        for f in fields:
            v = o.get(f)
            if v is None or test(v):
                continue
            text = v if isinstance(v, str) else json.dumps(v)
            out.append((*head, f, item_no, text, expected))

    def fits_int(v):
        return isinstance(v, str) and bool(re.fullmatch(r"\s*[+-]?\d+(\.0*)?\s*", v)) and -(2**31) <= float(v) < 2**31

    def fits_dec(v):
        return isinstance(v, str) and _dec_ok(v)

    for f, n, c, t in rows:
        if parse_object(t) is None:
            continue
        o = json.loads(t, parse_int=str, parse_float=str)
        rid = _get(o, ("_id", "$oid"))
        scopes = [(c, o, 0)]
        if c == "receipts" and isinstance(o.get("rewardsReceiptItemList"), list):
            scopes += [("items", it, i) for i, it in enumerate(o["rewardsReceiptItemList"], 1) if isinstance(it, dict)]
        for scope, obj, item_no in scopes:
            head = (number, f, n, c, rid)
            check(INTS.get(scope, []), fits_int, "integer", obj, item_no, head)
            check(DECS.get(scope, []), fits_dec, "decimal", obj, item_no, head)
            check(BOOLS.get(scope, []), _bool_ok, "boolean", obj, item_no, head)
    return out


def versions(docs, deliveries):
    """Receipt versions by ``(id, modify date)``; deliveries as lines, oldest first."""
    best = {(r[0], r[7]): r for r in base_receipts(docs).values()}
    for rows in deliveries:
        for _, _, o in ok_objects(rows, "receipts"):
            r = delivered_receipt(o)
            best[r[0], r[7]] = r
    chains = defaultdict(list)
    for (rid, at), r in best.items():
        chains[rid].append((at is not None, at or _dt.datetime.min, at, r))
    out = []
    for rid, chain in chains.items():
        chain.sort(key=lambda v: v[:2])
        for i, (*_, at, r) in enumerate(chain):
            last = i == len(chain) - 1
            out.append((rid, i + 1, r[12], r[13], at, None if last else chain[i + 1][2], last))
    return out
