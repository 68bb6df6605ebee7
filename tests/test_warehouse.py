"""The warehouse load against a record-at-a-time model, and its laws."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordwise import session
from ordwise.operators import relational, upsert
from ordwise.operators.components import component_sizes
from ordwise.plans import ingest, warehouse
from ordwise.tables import Tables
from tests import sequential_model as model
from tests.conftest import data_dir

STORED = "customer_id string, customer_name string, mobile_number string, region string"
RECORDS = ("batch_no long, file_name string, line_no long, customer_id string, "
           "customer_name string, mobile_number string, region string")


def test_two_key_upsert_scenario(spark):
    stored = spark.createDataFrame(
        [("A", "Ann", "p1", "West"), ("B", "Bob", "p2", "East")], STORED)
    records = spark.createDataFrame([
        (1, "f", 2, "C", "Cy", "p3", "Unknown"),
        (1, "f", 3, "A", "Ann2", "p4", "West"),
        (1, "f", 4, "D", "Dee", "p2", "North"),
        (1, "f", 5, "C", "Cy", "p4", "South"),
        (1, "f", 6, "E", "Eve", "p1", "West"),
    ], RECORDS)
    up = upsert.upsert_customers(stored, records)
    final = {r.customer_id: (r.customer_name, r.mobile_number, r.region)
             for r in up["customers"].collect()}
    assert final == {
        "A": ("Ann2", "p4", "West"),
        "B": ("Dee", "p2", "North"),
        "C": ("Cy", "p3", "Unknown"),
        "E": ("Eve", "p1", "West"),
    }
    outcomes = {r.line_no: (r.outcome, r.target_id) for r in up["outcomes"].collect()}
    assert outcomes == {2: ("inserted", "C"), 3: ("updated", "A"), 4: ("merged", "B"),
                        5: ("rejected", None), 6: ("inserted", "E")}


def test_replay_does_not_wait_for_the_end_of_a_component():
    taken = []

    def batches():
        for b in range(100):
            taken.append(b)
            n = 1000  # made-up customers who all give the same phone
            yield pa.RecordBatch.from_pydict({
                "component": ["A"] * n, "kind": ["record"] * n, "batch_no": [b] * n, "file_name": ["f"] * n,
                "line_no": list(range(n)), "customer_id": [f"C{b}-{i}" for i in range(n)], "customer_name": ["N"] * n,
                "mobile_number": ["9999999999"] * n, "region": ["R"] * n})

    first = next(upsert.replay(batches()))
    assert len(taken) < 20
    assert first["outcome"].to_pylist()[:3] == ["inserted", "merged", "merged"]


@pytest.mark.parametrize("seed, rounds, moves", [(1, 20, 10_000), (2, 20, 10_000), (3, 2, 10_000), (4, 20, 5)])
def test_common_phones_match_the_model(spark, monkeypatch, seed, rounds, moves):
    monkeypatch.setattr(upsert, "CROWDED_RECORDS", 25)
    monkeypatch.setattr(upsert, "MOST_ROUNDS", rounds)
    monkeypatch.setattr(upsert, "MOST_MOVES", moves)
    rng = random.Random(seed)
    ids = [f"C{i}" for i in range(120)]
    stored = [(ids[i], f"N{i}", None if i == 3 else f"p{i}", "R") for i in range(12)]
    records = []
    for line in range(600):  # made-up records, a third of which give the same placeholder phone
        phone = rng.choices(["p0", "q", None, f"p{rng.randint(0, 60)}"], [10, 3, 1, 14])[0]
        records.append((1 + line // 90, f"f{line // 45:02}", line, rng.choice(ids), f"n{line}", phone, f"r{line}"))
    customers, outcomes, snapshots = model.upsert_customers(
        stored, [((b, f, n), i, name, phone, region) for b, f, n, i, name, phone, region in records])
    up = upsert.upsert_customers(spark.createDataFrame(stored, STORED), spark.createDataFrame(records, RECORDS))
    assert {r.customer_id: [r.customer_name, r.mobile_number, r.region] for r in up["customers"].collect()} == customers
    assert {(r.batch_no, r.file_name, r.line_no): (r.outcome, r.target_id) for r in up["outcomes"].collect()} == outcomes
    held = {(r.mobile_number, b) for r in upsert.holder_segments(up["timeline"]).collect()
            for b in range(r.start, min(r.end, 8)) if model.holder_at(snapshots, b, r.mobile_number) == r.holder}
    assert held == {(p, b) for b in range(8) for p in {r[5] for r in records} | {s[2] for s in stored}
                    if model.holder_at(snapshots, b, p)}


def test_most_records_of_a_placeholder_phone_are_not_replayed(spark, monkeypatch):
    monkeypatch.setattr(upsert, "CROWDED_RECORDS", 100)
    records = [(1 + i // 500, "f", i, f"C{i}", "N", "9999999999" if i % 3 == 0 else f"p{i}", "R") for i in range(3000)]
    turns = upsert.crowded_phones(spark.createDataFrame([], STORED), spark.createDataFrame(records, RECORDS))
    assert turns.count() == 1000
    assert turns.filter("opener").count() == 1


def test_uncontested_ids_take_last_record(spark):
    stored = spark.createDataFrame([("A", "Ann", "p1", "West")], STORED)
    records = spark.createDataFrame([
        (2, "g", 2, "A", "Ann3", None, "East"),
        (1, "f", 2, "A", "Ann2", "p9", "West"),
        (1, "f", 3, "Z", "Zed", None, "North"),
        (3, "h", 2, "Z", "Zed2", "p8", "South"),
    ], RECORDS)
    up = upsert.upsert_customers(stored, records)
    final = {r.customer_id: (r.customer_name, r.mobile_number, r.region)
             for r in up["customers"].collect()}
    assert final == {"A": ("Ann3", None, "East"), "Z": ("Zed2", "p8", "South")}
    outcomes = {(r.file_name, r.line_no): r.outcome for r in up["outcomes"].collect()}
    assert outcomes == {("f", 2): "updated", ("g", 2): "updated", ("f", 3): "inserted",
                        ("h", 2): "updated"}


def test_rollup_takes_first_non_null_and_largest_total(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    lines = spark.createDataFrame([
        ("f", 1, 1, "O1", None, t1, Decimal("10.00")),
        ("f", 2, 1, "O1", "p1", t2, Decimal("30.00")),
        ("f", 3, 1, "O1", "p2", None, Decimal("20.00")),
        ("f", 4, 1, None, "p3", t2, Decimal("5.00")),
    ], "file_name string, record_no long, batch_no long, order_id string, mobile_number string, "
       "order_date_time timestamp_ntz, total_amount decimal(12,2)")
    rows = relational.rollup_orders(lines.repartition(3)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.mobile_number, r.order_date_time, r.order_total, r.line_count) == ("p1", t1, Decimal("30.00"), 3)


@pytest.fixture(scope="module")
def odd_inputs(spark):
    return warehouse.Inputs.from_tables(Tables(spark, data_dir("odd")))


@pytest.fixture(scope="module")
def odd_model(spark, odd_inputs):
    inp = odd_inputs
    files = ingest.loadable_files(inp.landed_files, inp.ingestion_log)
    valid, _ = warehouse.customer_stage(inp.customer_feed, files)
    recs = [((r.batch_no, r.file_name, r.line_no), r.customer_id, r.customer_name,
             r.mobile_number, r.region) for r in valid.collect()]
    stored = [(r.customer_id, r.customer_name, r.mobile_number, r.region)
              for r in inp.customers.collect()]
    customers, outcomes, snapshots = model.upsert_customers(stored, recs)
    stage = warehouse.order_stage(inp.order_line_feed, files)
    rolled = [((r.batch_no, r.file_name), r.order_id, r.mobile_number, r.order_date_time,
               r.order_total) for r in stage.rolled.collect()]
    orders = [(r.order_id, r.mobile_number, r.customer_id, r.order_date_time, r.order_total)
              for r in inp.orders.collect()]
    batches = [r.batch_no for r in inp.landed_files.select("batch_no").distinct().collect()]
    return customers, outcomes, snapshots, orders, rolled, batches


def test_warehouse_run_matches_sequential_model(spark, odd_inputs, odd_model):
    customers, outcomes, snapshots, orders, rolled, batches = odd_model
    result = warehouse.plan_run(odd_inputs, link_live=True)
    got = {r.customer_id: [r.customer_name, r.mobile_number, r.region]
           for r in result.customers.collect()}
    assert got == customers
    got_out = {(r.batch_no, r.file_name, r.line_no): (r.outcome, r.target_id)
               for r in result.outcomes.collect()}
    assert got_out == outcomes
    expected = model.load_orders(orders, rolled, snapshots, batches, backfill=True)
    got_orders = {r.order_id: [r.mobile_number, r.customer_id, r.order_date_time, r.order_total]
                  for r in result.orders.collect()}
    assert got_orders == expected


def test_order_batches_match_sequential_model(spark, odd_inputs, odd_model):
    _, _, snapshots, orders, rolled, batches = odd_model
    result = warehouse.plan_run(odd_inputs, orders_only=True, link_live=False)
    expected = model.load_orders(orders, rolled, {0: snapshots[0]}, batches, backfill=False)
    got = {r.order_id: [r.mobile_number, r.customer_id, r.order_date_time, r.order_total]
           for r in result.orders.collect()}
    assert got == expected


def test_components_match_union_find(spark, odd_inputs):
    inp = odd_inputs
    valid, _ = warehouse.customer_stage(inp.customer_feed, None)
    edges = inp.customers.select(F.upper("customer_id").alias("cid"), "mobile_number").unionByName(
        valid.select(F.col("customer_id").alias("cid"), "mobile_number"))
    pairs = [(r.cid, r.mobile_number) for r in edges.collect()]
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, phone in pairs:
        find(("id", cid))
        if phone is not None:
            a, b = find(("id", cid)), find(("phone", phone))
            if a != b:
                parent[a] = b
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        ids = sorted(m[1] for m in members if m[0] == "id")
        phones = [m for m in members if m[0] == "phone"]
        for i in ids:
            expected[i] = (ids[0], len(ids), len(phones))
    got = {r.cid: (r.component, r.ids, r.phones) for r in component_sizes(edges).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def first_run(spark, odd_inputs):
    out = session.new_work_dir(spark, "test-run")
    at = dt.datetime(2026, 4, 1)
    return warehouse.warehouse_run(spark, odd_inputs, out, at, created_at=at)


def test_rerun_with_its_log_changes_nothing(spark, odd_inputs, first_run):
    columns = ["id", "source_file", "file_checksum", "rows_int", "status"]
    log = odd_inputs.ingestion_log.select(*columns).unionByName(first_run["ingestion_log"].select(*columns))
    assert log.select("id").distinct().count() == log.count()
    again = warehouse.Inputs(
        odd_inputs.customer_feed, odd_inputs.order_line_feed, odd_inputs.landed_files,
        log, first_run["customers"], first_run["orders"])
    result = warehouse.plan_run(again, link_live=True)
    assert result.log_rows.filter(F.col("status") == "loaded").count() == 0
    assert result.orders.exceptAll(first_run["orders"]).count() == 0
    assert first_run["orders"].exceptAll(result.orders).count() == 0
    assert result.customers.exceptAll(first_run["customers"]).count() == 0


def test_run_keeps_stored_orders_and_links(spark, odd_inputs, first_run):
    stored = odd_inputs.orders.select(F.upper("order_id").alias("order_id"),
                                      F.col("customer_id").alias("was"))
    assert stored.join(first_run["orders"], "order_id", "left_anti").count() == 0
    joined = stored.join(first_run["orders"], "order_id")
    assert joined.filter(F.col("was").isNotNull() & (F.col("was") != F.col("customer_id"))).count() == 0
    assert first_run["orders"].groupBy("order_id").count().filter("count > 1").count() == 0


def test_every_loaded_line_is_an_item_or_a_dead_letter(spark, odd_inputs, first_run):
    files = ingest.loadable_files(odd_inputs.landed_files, odd_inputs.ingestion_log)
    lines = warehouse.only_files(odd_inputs.order_line_feed, files) \
        .dropDuplicates(["file_name", "record_no"]).count()
    items = first_run["order_items"].count()
    dead = first_run["dead_letter"].filter(F.col("stage").isin("orders", "order_items")).count()
    assert items + dead == lines
    assert first_run["order_items"].select("id").distinct().count() == items
    assert first_run["order_items"].filter(F.col("id").isNull()).count() == 0


def test_dead_letters_carry_raw_json(spark, first_run):
    dead = first_run["dead_letter"]
    assert dead.filter(F.col("raw_data").isNull() | ~F.col("raw_data").startswith("{")).count() == 0
    assert {r.stage for r in dead.select("stage").distinct().collect()} <= {
        "customers", "orders", "order_items", "orders_upsert"}


def test_delete_and_rekey_laws(spark):
    t = Tables(spark, data_dir("odd"))
    customers, orders = warehouse.delete_customers(t.customer_requests, t.stored_customers, t.stored_orders)
    assert orders.count() == t.stored_orders.count()
    new_customers, new_orders = warehouse.rekey_customers(t.customer_requests, t.stored_customers,
                                                          t.stored_orders)
    assert new_customers.select(F.upper("customer_id")).distinct().count() == t.stored_customers.count()
    assert new_orders.count() == t.stored_orders.count()


def test_phone_holder_history_matches_model(spark, odd_inputs, odd_model):
    _, _, snapshots, _, _, _ = odd_model
    history = warehouse.phone_holder_history(odd_inputs).collect()
    changes = {}
    for r in history:
        changes.setdefault(r.mobile_number, []).append((r.batch_no, r.holder))
    for phone, events in changes.items():
        for batch, holder in events:
            assert model.holder_at(snapshots, batch, phone) == holder
    for batch, holders in snapshots.items():  # no change is missing
        for phone, holder in holders.items():
            known = max((e for e in changes[phone] if e[0] <= batch), key=lambda e: e[0])
            assert known[1] == holder


def test_init_tables_writes_empty_typed_tables(spark):
    from ordwise.tables import KEYS, WAREHOUSE_SCHEMAS, init_tables

    folder = session.new_work_dir(spark, "test-init")
    assert set(init_tables(spark, folder)) == set(WAREHOUSE_SCHEMAS)
    state = warehouse.Warehouse(spark, folder)
    for name, schema in WAREHOUSE_SCHEMAS.items():
        df = state.current(name) if name in KEYS else state.appended(name)
        assert df.count() == 0
        assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
