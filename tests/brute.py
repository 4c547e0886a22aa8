"""Plain sequential reference implementations used to check the distributed operators."""

from __future__ import annotations

import datetime
import math


def _z(x):
    return 0.0 if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


def monthly(movements, items):
    """State of each item at each month's end: one replay a month of all that happened until then."""
    month = lambda m: m["moved_at"].date().replace(day=1)
    known = {m["movement_id"]: m for m in movements if m["kind"] != "purchase" or m["unit_price"] is not None}
    first, last = min(map(month, movements)), max(map(month, movements))
    out, before = {}, replay([], items)
    while first <= last:
        ordered = sorted((m for m in known.values() if month(m) <= first), key=lambda m: (month(m), m["seq"], m["movement_id"]))
        after = replay([{**m, "seq": i} for i, m in enumerate(ordered)], items)
        for code, (s, a, v, _) in after.items():
            kinds = [sum(m["quantity"] for m in ordered if month(m) == first and m["item_code"] == code and m["kind"] == k)
                     for k in ("purchase", "receipt", "issue", "production")]
            out[code, first] = (before[code][0], *kinds, s, a, v)
        before, first = after, (first.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
    return out


def late_corrections(movements, items):
    """For each item and month with late movements: their number, and the state with and without them."""
    month = lambda m: m["moved_at"].date().replace(day=1)
    known = {m["movement_id"]: m for m in movements if m["kind"] != "purchase" or m["unit_price"] is not None}.values()
    out, codes = {}, {i["item_code"] for i in items}
    for end in sorted({month(m) for m in known}):
        after = (end.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)
        happened = sorted((m for m in known if month(m) <= end), key=lambda m: (month(m), m["seq"], m["movement_id"]))
        late = [m for m in happened if m["recorded_at"] is None or m["recorded_at"].date() >= after]
        views = [replay([{**m, "seq": i} for i, m in enumerate(ms)], items) for ms in ([m for m in happened if m not in late], happened)]
        for code in {m["item_code"] for m in late} & codes:
            (s0, a0, v0, _), (s1, a1, v1, _) = (v[code] for v in views)
            out[code, end] = (sum(m["item_code"] == code for m in late), s0, s1, a0, a1, v0, v1)
    return out


def replay(movements, items, revalue=False, truncate=False):
    """Apply movements (dicts) in seq order, once per movement_id, to items (dicts)."""
    state = {i["item_code"]: [_z(i.get("current_stock")), _z(i.get("weighted_avg_price")), _z(i.get("total_value")), 0] for i in items}
    seen = set()
    for m in sorted(movements, key=lambda r: r["seq"]):
        if m["movement_id"] in seen:
            continue
        seen.add(m["movement_id"])
        code = m["item_code"]
        if code not in state:
            continue
        s, a, v, n = state[code]
        q = float(m["quantity"])
        if truncate:
            q = float(int(q))
        p = m.get("unit_price")
        p = None if p is None or (isinstance(p, float) and math.isnan(p)) else float(p)
        f = _z(m.get("other_fees"))
        k = m["kind"]
        if k == "purchase":
            if p is None:
                continue
            s1 = s + q
            v1 = v + q * p + f
            a1 = v1 / s1 if round(s1, 6) > 0 else 0.0
        elif k == "receipt":
            s1 = s + q
            if p is not None:
                a1 = p if round(s, 6) == 0 else ((a * s + q * p) / s1 if round(s1, 6) != 0 else 0.0)
            else:
                a1 = a
            v1 = s1 * a
        elif k == "issue":
            s1, a1, v1 = s - q, a, (s - q) * a
        elif k == "production":
            s1, a1, v1 = s - q, a, v
        else:
            continue
        if revalue:
            v1 = s1 * a1
        state[code] = [s1, a1, v1, n + 1]
    return {k: tuple(v) for k, v in state.items()}
