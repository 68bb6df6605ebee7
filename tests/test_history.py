"""Reports on what each batch changed, against the tables as they stand after every batch."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ordwise.functions import fold_key
from ordwise.plans import history, ingest, warehouse
from ordwise.tables import Tables
from tests import sequential_model as model
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def states(spark):
    """{batch: (customers, orders)} by a record-at-a-time load, batch 0 first."""
    inp = warehouse.Inputs.from_tables(Tables(spark, data_dir("odd")))
    files = ingest.loadable_files(inp.landed_files, inp.ingestion_log)
    valid, _ = warehouse.customer_stage(inp.customer_feed, files)
    records = [((r.batch_no, r.file_name, r.line_no), r.customer_id, r.customer_name, r.mobile_number, r.region)
               for r in valid.collect()]
    stored = [tuple(r) for r in inp.customers.select(*warehouse.CUSTOMER_COLUMNS).collect()]
    rolled = [((r.batch_no, r.file_name), r.order_id, r.mobile_number, r.order_date_time, r.order_total)
              for r in warehouse.order_stage(inp.order_line_feed, files).rolled.collect()]
    orders = [tuple(r) for r in inp.orders.select(*warehouse.ORDER_COLUMNS).collect()]
    batches = sorted(r.batch_no for r in inp.landed_files.select("batch_no").distinct().collect())
    found = {}
    for b in [0, *batches]:
        customers, _, snapshots = model.upsert_customers(stored, [r for r in records if r[0][0] <= b])
        loaded = model.load_orders(orders, [r for r in rolled if r[0][0] <= b], snapshots, [x for x in batches if x <= b], True)
        found[b] = {k: tuple(v) for k, v in customers.items()}, loaded
    return found


def test_customer_history_gives_every_batch(spark, states):
    rows = history.run_customer_history(spark, data_dir("odd")).collect()
    for b, (customers, _) in states.items():
        now = [r for r in rows if r.valid_from <= b and (r.valid_to is None or r.valid_to > b)]
        assert len(now) == len(customers)
        assert {r.customer_id: (r.customer_name, r.mobile_number, r.region) for r in now} == customers
    versions = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.customer_id, r.valid_from)):
        versions[r.customer_id].append(tuple(r)[3:])
    assert all(a != b for v in versions.values() for a, b in zip(v, v[1:]))


def test_revenue_changes_explain_every_batch(spark, states):
    def placed(b):
        customers, orders = states[b]
        regions = {o: (customers[v[1].upper()][2],) if v[1] and v[1].upper() in customers else None for o, v in orders.items()}
        return regions, {o: v[3] or Decimal(0) for o, v in orders.items()}

    names = {c[2] for customers, _ in states.values() for c in customers.values()}
    fold = {r.name: r.key for r in spark.createDataFrame([(n,) for n in names], "name string").select(
        "name", fold_key(F.col("name")).alias("key")).collect()}
    expected, batches = {}, sorted(states)
    for before, b in zip(batches, batches[1:]):
        (was, old), (now, new) = placed(before), placed(b)
        was, now = ({o: r and (fold[r[0]],) for o, r in x.items()} for x in (was, now))
        sums = {r[0]: [Decimal(0)] * 5 for r in [*was.values(), *now.values()] if r}
        for o, r in now.items():
            if r:
                sums[r[0]][4] += new[o]
            if o not in was:
                if r:
                    sums[r[0]][0] += new[o]
            elif was[o] == r:
                if r:
                    sums[r[0]][1] += new[o] - old[o]
            else:
                if r:
                    sums[r[0]][2] += new[o]
                if was[o]:
                    sums[was[o][0]][3] += old[o]
        expected |= {(b, region): tuple(v) for region, v in sums.items()}
    got = {(r.batch_no, r.region): tuple(r)[2:] for r in history.run_regional_revenue_changes(spark, data_dir("odd")).collect()}
    assert got == expected
