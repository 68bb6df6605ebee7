"""Upserts of customers and orders into the warehouse tables.

Customers have two unique keys, id and phone, and records apply one at a
time in source order (batch_no, file_name, line_no):

* id new, phone free (or NULL): the record is inserted;
* id known, phone free or its own: name, phone and region are overwritten
  and the old phone becomes free;
* id new, phone held by customer X: X takes the record's name and region,
  keeps its id and phone, and the new id is not created (``merged``);
* id known, phone held by another id: the record is rejected
  (``duplicate_phone``).

An id whose phones no other id ever holds can only ever be inserted or
updated, so its records resolve by "last record wins" with partial
aggregates. Only ids in a contested component of the id/phone graph (one
that holds more than one id) need the ordered replay. Their records pass
through it as a stream sorted by component and source order, which holds the
current customers and phones of one component at a time. Blank phones are NULL before this
point, so they never join ids into one component.

A placeholder phone that a large share of all records carry would tie their ids into
one such stream. But while somebody holds a phone, others who send it change nothing about
who holds what. So of a common phone's records only those that may find it free are
replayed, and the others are settled from what they found (see ``crowded_phones``).

Besides the final table and each record's outcome, the upsert yields a phone
holder timeline: for each phone and batch where its holder changed, the
holder after that batch (NULL when freed). Orders use it to link to the
customer holding their phone at the time they were loaded.
"""

from __future__ import annotations

import datetime as dt

import itertools
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordwise import session
from ordwise.operators.components import component_sizes

# The replay runs in Python workers. Its code ships with each task by value,
# so executors need pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQ = ["batch_no", "file_name", "line_no"]
FIELDS = ["customer_name", "mobile_number", "region"]

REPLAY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("mobile_number", T.StringType()),
    T.StructField("region", T.StringType()),
])


OUT_ROWS = 10_000


def replay_component(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Apply one contested component's records, which come in order.

    Rows (kind, batch_no, file_name, line_no, customer_id, *FIELDS) of kind
    ``stored`` come first and are the component's customers before the run,
    rows of kind ``record`` are the incoming records. Yields outcome rows
    (whose customer_id is who holds the record's phone afterwards),
    holder-timeline rows and final customer rows (``kind`` says which).
    """
    cust: dict[str, tuple] = {}
    holder: dict[str, str] = {}
    before: dict[str, str | None] = {}  # holders at the start of the batch, of phones it touched

    def hold(phone, cid):
        before.setdefault(phone, holder.get(phone))
        if cid is None:
            del holder[phone]
        else:
            holder[phone] = cid

    def events(batch):
        for p in sorted(before):
            if before[p] != holder.get(p):
                yield ("event", batch, None, None, None, holder.get(p), None, None, p, None)
        before.clear()

    current = None
    for kind, batch_no, file_name, line_no, cid, name, phone, region in rows:
        if kind == "stored":
            cust[cid] = (name, phone, region)
            if phone is not None:
                holder[phone] = cid
            continue
        if batch_no != current:
            yield from events(current)
        current = batch_no
        held_by = holder.get(phone) if phone is not None else None
        if cid not in cust and held_by is not None:
            cust[held_by] = (name, cust[held_by][1], region)
            outcome, target = "merged", held_by
        elif held_by is None or held_by == cid:
            outcome, target = "updated" if cid in cust else "inserted", cid
            old = cust[cid][1] if cid in cust else None
            if old is not None and old != phone and holder.get(old) == cid:
                hold(old, None)
            cust[cid] = (name, phone, region)
            if phone is not None:
                hold(phone, cid)
        else:
            outcome, target = "rejected", None
        held_by = holder.get(phone) if phone is not None else None
        yield ("outcome", batch_no, file_name, line_no, outcome, target, held_by, None, None, None)
    yield from events(current)
    for cid, (name, phone, region) in cust.items():
        yield ("customer", None, None, None, None, None, cid, name, phone, region)


def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay components whose rows come one after the other, each in order."""
    names = [f.name for f in REPLAY_SCHEMA.fields]
    types = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.string() for f in REPLAY_SCHEMA.fields]
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    out = (done for _, group in itertools.groupby(rows, key=lambda row: row[0])
           for done in replay_component(row[1:] for row in group))
    while part := list(itertools.islice(out, OUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)


CROWDED_RECORDS = 100_000  # records of one phone that are too many to replay in one stream
MOST_ROUNDS = 20
MOST_MOVES = 10_000


def crowded_phones(stored: DataFrame, records: DataFrame) -> DataFrame | None:
    """The records of phones that more than CROWDED_RECORDS records carry, split into turns.

    A phone becomes free only by a record of its holder that moves to another
    phone. Between two such moves it can't become free, and the first record
    that carries it in between, its turn's opener, takes it if it is free. All later
    ones of that turn find it held by the same customer, so they insert,
    move and free nothing.

    Who can hold a phone is its stored holder and whoever opens a turn, and
    each new one of them may add turns. So turns and holders are found together, in rounds,
    until no phone gets another holder. Phones that change hands more often
    than MOST_ROUNDS or MOST_MOVES allow are left out, and so replayed whole.

    Returns mobile_number, turn, SEQ, customer_id and opener, or None if no phone is that common.
    """
    crowded = records.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("mobile_number").isNotNull() & (F.col("_n") > CROWDED_RECORDS)).select("mobile_number")
    crowded = session.materialize(crowded, "crowded-phones")
    if crowded.isEmpty():
        return None
    seq = F.struct(*SEQ)
    carried = records.join(crowded, "mobile_number").select("mobile_number", *SEQ, "customer_id")
    first = stored.join(crowded, "mobile_number").select("mobile_number", "customer_id")
    holders = session.materialize(first, "holders")
    sizes = holders.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("_before"))
    for _ in range(MOST_ROUNDS):
        # a phone's holders have few records, so its moves fit beside each of its own
        own = records.select("customer_id", F.col("mobile_number").alias("_to"), seq.alias("_at"))
        moves = holders.join(own, "customer_id").filter(~F.col("mobile_number").eqNullSafe(F.col("_to"))) \
            .select("mobile_number", "_at").distinct()
        restless = moves.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > MOST_MOVES)
        moves = moves.join(restless, "mobile_number", "left_anti").groupBy("mobile_number").agg(
            F.collect_list("_at").alias("_moves"))
        turns = carried.join(moves, "mobile_number", "left").withColumn("turn", F.when(
            F.col("_moves").isNull(), 0).otherwise(F.size(F.filter("_moves", lambda at: at < seq)))).drop("_moves")
        openers = session.materialize(turns.groupBy("mobile_number", "turn").agg(
            F.min(F.struct(*SEQ, "customer_id")).alias("_first")), "openers")
        found = session.materialize(
            first.unionByName(openers.select("mobile_number", "_first.customer_id")).distinct(), "holders")
        now = found.groupBy("mobile_number").agg(F.count(F.lit(1)).alias("_now"))
        settled = now.join(sizes, "mobile_number", "left").filter("_now = _before").select("mobile_number")
        if settled.count() == crowded.count():
            break
        holders, sizes = found, now.withColumnRenamed("_now", "_before")
    kept = settled.join(restless, "mobile_number", "left_anti")
    marked = turns.join(kept, "mobile_number", "left_semi").join(openers, ["mobile_number", "turn"])
    return session.materialize(marked.select(
        "mobile_number", "turn", *SEQ, "customer_id", (F.col("_first") == F.struct(*SEQ, "customer_id")).alias("opener")),
        "turns")


def upsert_customers(stored: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """Apply ``records`` to ``stored`` customers with the two-key upsert.

    Takes and returns what ``replay_records`` does. Records that only find a
    common phone held are settled by joins instead of being replayed.
    """
    st = stored.select(F.upper("customer_id").alias("customer_id"), *FIELDS)
    turns = crowded_phones(st, records.select(*SEQ, "customer_id", *FIELDS))
    if turns is None:
        return replay_records(stored, records)
    key = ["file_name", "line_no"]
    waiting = turns.filter("NOT opener")
    done = replay_records(stored, records.join(waiting.select(*key), key, "left_anti"))
    outcomes = session.materialize(done["outcomes"], "outcomes")

    found = turns.filter("opener").join(outcomes.select(*key, "holder"), key).select("mobile_number", "turn", "holder")
    born = outcomes.filter("outcome = 'inserted'").select(
        F.col("target_id").alias("customer_id"), F.struct(*SEQ).alias("_born")).unionByName(
        st.select("customer_id", F.lit(None).cast("struct<batch_no: long, file_name: string, line_no: long>").alias("_born")))
    exists = F.col("_known") & (F.col("_born").isNull() | (F.col("_born") < F.struct(*SEQ)))
    outcome = F.when(F.col("customer_id") == F.col("holder"), "updated").when(exists, "rejected").otherwise("merged")
    settled = waiting.join(found, ["mobile_number", "turn"]).join(
        born.withColumn("_known", F.lit(True)), "customer_id", "left").withColumn("outcome", outcome).select(
        *key, "batch_no", "outcome", F.when(F.col("outcome") != "rejected", F.col("holder")).alias("target_id"), "holder")
    settled = session.materialize(settled, "settled")
    # holders take name and region of the last record that wrote to them
    touched = settled.filter("target_id IS NOT NULL").select("target_id").distinct()
    writes = outcomes.unionByName(settled).join(touched, "target_id", "left_semi").select(*key, "target_id")
    last = records.join(writes, key).groupBy(F.col("target_id").alias("customer_id")).agg(
        F.max_by(F.struct("customer_name", "region"), F.struct(*SEQ)).alias("_last"))
    customers = done["customers"].join(last, "customer_id", "left")
    latest = [F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col(f"_last.{c}")).alias(c)
              for c in ("customer_name", "region")]
    return done | {"outcomes": outcomes.unionByName(settled),
                   "customers": customers.select("customer_id", latest[0], "mobile_number", latest[1],
                                                 (F.col("changed") | F.col("_last").isNotNull()).alias("changed"))}


def replay_records(stored: DataFrame, records: DataFrame) -> dict[str, DataFrame]:
    """Apply ``records`` to ``stored`` customers, contested ids by an ordered replay.

    ``stored``: customer_id, customer_name, mobile_number, region.
    ``records``: batch_no, file_name, line_no plus those four, already
    cleaned and validated, ids upper case.

    Returns ``customers`` (the final table, with ``changed`` false for rows that
    surely stayed as they were), ``outcomes`` (file_name,
    line_no, batch_no, outcome, target_id and the phone's holder per record) and ``timeline``
    (mobile_number, batch_no, holder; batch 0 is the stored state).
    """
    st = stored.select(F.upper("customer_id").alias("customer_id"), *FIELDS)
    rec = records.select(*SEQ, "customer_id", *FIELDS)
    edges = st.select(F.col("customer_id").alias("cid"), "mobile_number").unionByName(
        rec.select(F.col("customer_id").alias("cid"), "mobile_number"))
    # Written once: the stored rows, the records and the timeline all join it.
    comps = session.materialize(component_sizes(edges).select(
        F.col("cid").alias("customer_id"), "component", (F.col("ids") > 1).alias("contested")),
        "components")

    st_c = st.join(comps, "customer_id")
    rec_c = rec.join(comps, "customer_id")

    # Contested components: ordered replay, stored customers first.
    replay_in = st_c.filter("contested").select(
        F.lit("stored").alias("kind"), "component",
        F.lit(None).cast("long").alias("batch_no"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"), "customer_id", *FIELDS,
    ).unionByName(rec_c.filter("contested").select(
        F.lit("record").alias("kind"), "component", *SEQ, "customer_id", *FIELDS))
    replayed = replay_in.select("component", "kind", *SEQ, "customer_id", *FIELDS).repartition("component") \
        .sortWithinPartitions("component", F.desc("kind"), *SEQ).mapInArrow(replay, REPLAY_SCHEMA)
    replayed = session.materialize(replayed, "replayed")

    # Uncontested ids: every record applies; the last one wins.
    simple = rec_c.filter(~F.col("contested"))
    order_key = F.struct(*SEQ)
    latest = simple.groupBy("customer_id").agg(
        F.max_by(F.struct(*FIELDS), order_key).alias("v"),
        F.min(order_key).alias("_first"),
    )
    stored_ids = st.select("customer_id").withColumn("_stored", F.lit(True))
    first_seen = latest.join(stored_ids, "customer_id", "left").select(
        "customer_id", F.col("_first.batch_no").alias("_fb"), F.col("_first.file_name").alias("_ff"),
        F.col("_first.line_no").alias("_fl"), F.col("_stored").isNotNull().alias("_stored"))
    simple_outcomes = simple.join(first_seen, "customer_id").select(
        "file_name", "line_no", "batch_no",
        F.when(~F.col("_stored") & (F.col("batch_no") == F.col("_fb"))
               & (F.col("file_name") == F.col("_ff")) & (F.col("line_no") == F.col("_fl")),
               "inserted").otherwise("updated").alias("outcome"),
        F.col("customer_id").alias("target_id"), F.col("customer_id").alias("holder"),
    )
    simple_final = latest.select("customer_id", "v.*", F.lit(True).alias("changed"))
    untouched = st_c.filter(~F.col("contested")).join(latest.select("customer_id"), "customer_id",
                                                      "left_anti").select(
        "customer_id", *FIELDS, F.lit(False).alias("changed"))

    customers = (
        simple_final.unionByName(untouched)
        .unionByName(replayed.filter(F.col("kind") == "customer").select(
            "customer_id", *FIELDS, F.lit(True).alias("changed")))
    )
    outcomes = simple_outcomes.unionByName(
        replayed.filter(F.col("kind") == "outcome").select(
            "file_name", "line_no", "batch_no", "outcome", "target_id", F.col("customer_id").alias("holder")))

    # Timeline of uncontested ids: their phone at the end of each batch.
    per_batch = simple.groupBy("customer_id", "batch_no").agg(
        F.max_by("mobile_number", F.struct("file_name", "line_no")).alias("mobile_number"))
    initial = st_c.filter(~F.col("contested")).select(
        "customer_id", F.lit(0).cast("long").alias("batch_no"), "mobile_number")
    steps = initial.unionByName(per_batch).withColumn(
        "_prev", F.lag("mobile_number").over(Window.partitionBy("customer_id").orderBy("batch_no")))
    is_first = F.col("batch_no") == 0
    gained = steps.filter(
        F.col("mobile_number").isNotNull()
        & (is_first | F.col("_prev").isNull() | (F.col("_prev") != F.col("mobile_number")))
    ).select("mobile_number", "batch_no", F.col("customer_id").alias("holder"))
    freed = steps.filter(
        F.col("_prev").isNotNull()
        & (F.col("mobile_number").isNull() | (F.col("_prev") != F.col("mobile_number")))
    ).select(F.col("_prev").alias("mobile_number"), "batch_no", F.lit(None).cast("string").alias("holder"))
    contested_initial = st_c.filter("contested").filter(F.col("mobile_number").isNotNull()).select(
        "mobile_number", F.lit(0).cast("long").alias("batch_no"), F.col("customer_id").alias("holder"))
    timeline = (
        gained.unionByName(freed)
        .unionByName(contested_initial)
        .unionByName(replayed.filter(F.col("kind") == "event").select(
            "mobile_number", "batch_no", F.col("target_id").alias("holder")))
    )
    return {"customers": customers, "outcomes": outcomes, "timeline": timeline}


def holder_segments(timeline: DataFrame) -> DataFrame:
    """Phone holder intervals: (mobile_number, start, end, holder).

    The holder holds the phone after batch ``start`` through batch
    ``end - 1``. The window per phone sees one row per batch in which the
    phone changed hands, a number bounded by the batch count.
    """
    w = Window.partitionBy("mobile_number").orderBy("batch_no")
    last = timeline.groupBy("mobile_number", "batch_no").agg(F.last("holder").alias("holder"))
    return last.select(
        "mobile_number", F.col("batch_no").alias("start"),
        F.coalesce(F.lead("batch_no").over(w), F.lit(1 << 40)).alias("end"), "holder",
    ).filter(F.col("holder").isNotNull())


ORDER_FIELDS = ["mobile_number", "order_date_time", "order_total"]


def upsert_orders(
    stored: DataFrame,
    rolled: DataFrame,
    link_segments: DataFrame,
    backfill_from: int | None = None,
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """Merge per-file order roll-ups into the stored orders.

    ``rolled`` has one row per (file_name, order_id) with batch_no and the
    order fields. Files apply in (batch_no, file_name) order: the last file
    sets phone, time and total (a NULL overwrites), the first file of a new
    order links it to the customer holding its phone in ``link_segments``
    at that batch. An existing order keeps its customer_id.

    With ``backfill_from`` set, every order still without a customer is
    also linked after each batch from that one on, as a backfill after each
    batch would, to whoever holds its phone then. Without it, only new
    orders are linked, at insertion.

    Returns order_id, mobile_number, customer_id, order_date_time,
    order_total, created_at, is_new, inserted_in and linked_in (the batches that
    did so, 0 for what was before, NULL for no link) and changed, which is false for orders that stayed as they were. New orders take ``created_at``, stored ones keep theirs.
    """
    st = stored.select(F.upper("order_id").alias("order_id"), "customer_id", "created_at", *ORDER_FIELDS)
    seq = F.struct("batch_no", "file_name")
    versions = rolled.groupBy("order_id").agg(
        F.max_by(F.struct(*ORDER_FIELDS), seq).alias("last"),
        F.min_by(F.struct("batch_no", "mobile_number"), seq).alias("first"),
    )
    base = st.withColumn("_in_stored", F.lit(True)).join(versions, "order_id", "full_outer").select(
        "order_id",
        F.col("_in_stored").isNull().alias("is_new"),
        F.col("customer_id").alias("_stored_customer"),
        F.when(F.col("_in_stored"), F.col("created_at")).otherwise(F.lit(created_at).cast("timestamp"))
        .alias("created_at"),
        *[F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(c)).alias(c)
          for c in ORDER_FIELDS],
        F.col("first.batch_no").alias("_b0"),
        F.col("first.mobile_number").alias("_p0"),
        F.col("last").isNotNull().alias("_sent"),
    )

    # Candidate links, earliest first: (batch, phase), phase 0 = insertion.
    seg = link_segments.select(
        "mobile_number", F.col("start").alias("_hs"), F.col("end").alias("_he"), "holder")
    new_orders = base.filter("is_new").select("order_id", F.col("_p0").alias("mobile_number"),
                                               F.col("_b0").alias("_at"))
    at_insert = new_orders.join(seg, "mobile_number").filter(
        (F.col("_hs") <= F.col("_at")) & (F.col("_at") < F.col("_he"))
    ).select("order_id", F.struct(F.col("_at").alias("b"), F.lit(0).alias("phase")).alias("_when"),
             "holder")
    candidates = at_insert
    if backfill_from is not None:
        phones = _order_phase_segments(st, rolled, backfill_from)
        later = phones.join(seg, "mobile_number").filter(
            (F.greatest("_s", "_hs") < F.least("_e", "_he"))
        ).select("order_id", F.struct(F.greatest("_s", "_hs").alias("b"),
                                      F.lit(1).alias("phase")).alias("_when"), "holder")
        candidates = candidates.unionByName(later)
    link = candidates.groupBy("order_id").agg(
        F.min_by("holder", "_when").alias("_linked"), F.min("_when")["b"].alias("_linked_in"))
    return base.join(link, "order_id", "left").select(
        "order_id", "mobile_number",
        F.coalesce("_stored_customer", "_linked").alias("customer_id"),
        "order_date_time", "order_total", "created_at", "is_new",
        F.when(F.col("_stored_customer").isNotNull(), 0).otherwise(F.col("_linked_in")).alias("linked_in"),
        F.when(F.col("is_new"), F.col("_b0")).otherwise(0).alias("inserted_in"),
        (F.col("_sent") | (F.col("_stored_customer").isNull() & F.col("_linked").isNotNull())).alias("changed"),
    )


def _order_phase_segments(stored: DataFrame, rolled: DataFrame, first_batch: int) -> DataFrame:
    """Each order's phone between backfills: (order_id, mobile_number, _s, _e).

    The phone an order has at the end of batch b (its last file in b, or
    earlier state) holds for the backfills of batches ``_s`` .. ``_e - 1``.
    Stored orders without a customer start with their stored phone at
    ``first_batch``; linked ones keep their link and need no start.
    """
    per_batch = rolled.groupBy("order_id", "batch_no").agg(
        F.max_by("mobile_number", "file_name").alias("mobile_number"))
    initial = stored.filter(F.col("customer_id").isNull()).select(
        "order_id", F.lit(first_batch).cast("long").alias("batch_no"), "mobile_number", F.lit(0).alias("_rank"))
    steps = per_batch.select("order_id", "batch_no", "mobile_number", F.lit(1).alias("_rank")) \
        .unionByName(initial)
    w = Window.partitionBy("order_id").orderBy("batch_no", "_rank")
    return steps.select(
        "order_id", "mobile_number", F.col("batch_no").alias("_s"),
        F.coalesce(F.lead("batch_no").over(w), F.lit(1 << 40)).alias("_e"),
    ).filter((F.col("_s") < F.col("_e")) & F.col("mobile_number").isNotNull())
