"""A record-at-a-time model of the warehouse load, for tests.

It walks the cleaned records in source order with plain dictionaries, the
way a single-threaded loader would, so the distributed jobs can be checked
against it on small tables.
"""

from __future__ import annotations


def upsert_customers(stored: list[tuple], records: list[tuple]):
    """stored: (id, name, phone, region); records: (seq, id, name, phone, region).

    Returns (final customers dict, outcomes {seq: (outcome, target)},
    holders_after_batch {batch: {phone: id}}).
    """
    cust = {s[0].upper(): [s[1], s[2], s[3]] for s in stored}
    holder = {v[1]: k for k, v in cust.items() if v[1] is not None}
    outcomes = {}
    snapshots = {0: dict(holder)}
    current = None
    for seq, cid, name, phone, region in sorted(records, key=lambda r: r[0]):
        if current is not None and seq[0] != current:
            snapshots[current] = dict(holder)
        current = seq[0]
        h = holder.get(phone) if phone is not None else None
        if cid not in cust:
            if h is None:
                cust[cid] = [name, phone, region]
                if phone is not None:
                    holder[phone] = cid
                outcomes[seq] = ("inserted", cid)
            else:
                cust[h][0], cust[h][2] = name, region
                outcomes[seq] = ("merged", h)
        elif h is None or h == cid:
            old = cust[cid][1]
            if old is not None and holder.get(old) == cid:
                del holder[old]
            cust[cid] = [name, phone, region]
            if phone is not None:
                holder[phone] = cid
            outcomes[seq] = ("updated", cid)
        else:
            outcomes[seq] = ("rejected", None)
    if current is not None:
        snapshots[current] = dict(holder)
    return cust, outcomes, snapshots


def holder_at(snapshots: dict, batch: int, phone):
    """Holder of ``phone`` after the customers of ``batch`` were applied."""
    if phone is None:
        return None
    keys = [b for b in snapshots if b <= batch]
    return snapshots[max(keys)].get(phone) if keys else None


def load_orders(stored_orders: list[tuple], rolled: list[tuple], snapshots: dict,
                batches: list[int], backfill: bool):
    """stored_orders: (id, phone, customer, ts, total);
    rolled: ((batch, file), id, phone, ts, total).

    Applies files in order per batch; with ``backfill`` links unlinked
    orders after every batch in ``batches``. Returns {id: [phone, customer, ts, total]}.
    """
    orders = {o[0].upper(): [o[1], o[2], o[3], o[4]] for o in stored_orders}
    by_batch: dict[int, list] = {}
    for r in rolled:
        by_batch.setdefault(r[0][0], []).append(r)
    for b in sorted(set(batches) | set(by_batch)):
        for key, oid, phone, ts, total in sorted(by_batch.get(b, []), key=lambda r: r[0]):
            if oid in orders:
                orders[oid][0], orders[oid][2], orders[oid][3] = phone, ts, total
            else:
                orders[oid] = [phone, holder_at(snapshots, b, phone), ts, total]
        if backfill:
            for o in orders.values():
                if o[1] is None:
                    o[1] = holder_at(snapshots, b, o[0])
    return orders
