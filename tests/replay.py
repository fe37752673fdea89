"""Brute-force replay of the member change feed, one change at a time, as an
independent check of the closed-form merge and history."""

from __future__ import annotations

FIELDS = ("segment", "email", "home_shop_id", "registered_at")


def replay(members: list[dict], changes: list[dict]):
    """Return (final master by customer_id, list of history versions)."""
    seen, distinct = set(), []
    for c in changes:
        key = tuple(sorted(c.items()))
        if key not in seen:
            seen.add(key)
            distinct.append(c)
    state = {m["customer_id"]: dict(m, updated_at=None) for m in members}
    history: dict[int, list[dict]] = {}
    for m in members:
        history[m["customer_id"]] = [dict(valid_from=m["created_at"], valid_to=None, **{f: m[f] for f in FIELDS})]
    by_customer: dict[int, list[dict]] = {}
    for c in distinct:
        by_customer.setdefault(c["customer_id"], []).append(c)
    for cid, items in by_customer.items():
        items.sort(key=lambda c: (c["changed_at"], c["change_id"]))
        versions = history.setdefault(cid, [])
        i = 0
        while i < len(items):
            t = items[i]["changed_at"]
            group = [c for c in items[i:] if c["changed_at"] == t]
            i += len(group)
            for c in group:
                op = c["op"].strip().lower()
                if op == "delete":
                    state.pop(cid, None)
                else:
                    row = state.get(cid)
                    if row is None:
                        row = dict(customer_id=cid, member_no=None, full_name=None, birth_year=None,
                                   created_at=t, **{f: None for f in FIELDS})
                        state[cid] = row
                    for f in FIELDS:
                        if c[f] is not None:
                            row[f] = c[f]
                if cid in state:
                    state[cid]["updated_at"] = c["changed_at"]
            if versions and versions[-1]["valid_to"] is None:
                versions[-1]["valid_to"] = t
            if cid in state:
                versions.append(dict(valid_from=t, valid_to=None, **{f: state[cid][f] for f in FIELDS}))
    flat = [dict(customer_id=cid, **v) for cid, vs in history.items() for v in vs]
    return state, flat
