"""Data checks, the table store, and the booking fact and chain-state loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carecadence.operators import approx, bookings, quality, staging
from carecadence.plans import loads
from carecadence.plans.models import BookingModels
from carecadence.sources.store import TableStore


def values(df, column):
    return sorted((r[column] for r in df.collect()), key=lambda v: (v is not None, v))


# -- checks ------------------------------------------------------------------------------------
def test_primary_key_reports_repeats_and_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id long")
    assert sorted(map(tuple, quality.check_primary_key(df, "id").collect()), key=str) == [(1, 2), (None, 1)]


def test_composite_key_reports_repeats_and_partial_nulls(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    df = spark.createDataFrame([(1, jan), (1, feb), (1, feb), (2, None)], "k long, m date")
    got = {tuple(r) for r in quality.check_composite_key(df, ["k", "m"]).collect()}
    assert got == {(1, feb, 2), (2, None, 1)}


def test_foreign_key_reports_missing_parents_only(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "ref long")
    parent = spark.createDataFrame([(1,)], "id long")
    assert [tuple(r) for r in quality.check_foreign_key(child, "ref", parent, "id").collect()] == [(9, 2)]


def test_accepted_values_are_case_sensitive_and_null_passes(spark):
    df = spark.createDataFrame([("Patient",), ("patient",), ("Robot",), (None,)], "booked_by string")
    got = values(quality.check_accepted_values(df, "booked_by", ["Patient", "Doctor"]), "value")
    assert got == ["Robot", "patient"]


def test_freshness_limit_is_inclusive_and_empty_sources_fail(spark):
    now = "2025-02-08 00:00:00"
    def fresh(*stamps):
        df = spark.createDataFrame([(s,) for s in stamps], "loaded_at timestamp_ntz")
        return quality.check_freshness(df, "src", now).first()

    exactly = fresh(dt.datetime(2025, 2, 7))
    assert exactly["age_hours"] == 24.0 and exactly["is_fresh"]
    assert not fresh(dt.datetime(2025, 2, 6, 23, 59, 59))["is_fresh"]
    empty = fresh()
    assert empty["max_loaded_at"] is None and empty["age_hours"] is None and not empty["is_fresh"]


def test_collisions_ignore_exact_redeliveries(spark, landing):
    t = dt.datetime(2024, 1, 5)
    folder = landing(
        bookings=[dict(id=1, created_at=t), dict(id=1, created_at=t, loaded_at=dt.datetime(2024, 2, 1)),
                  dict(id=2, created_at=t), dict(id=2, created_at=t, status="canceled")],
        external_bookings=[dict(id=3, created_at=t)] * 2 + [dict(id=1, created_at=t)],
    )
    raw = BookingModels(spark, folder).raw
    got = {tuple(r) for r in quality.booking_id_collisions(raw.bookings, raw.external_bookings).collect()}
    assert got == {(1, True, 1), (2, False, 2)}


# -- table store --------------------------------------------------------------------------------
def test_store_overwrite_replaces_and_keeps_descriptions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([(1, "a"), (1, "a")], "id long, name string")
    got = store.overwrite(first, "core/t", "A table.", {"name": "The name."})
    assert got.count() == 2
    store.overwrite(spark.createDataFrame([(2, "b")], "id long, name string"), "core/t")
    assert [tuple(r) for r in store.read("core/t").collect()] == [(2, "b")]
    assert store.description("core/t") == "A table."
    first_gen = store.table_path("core/t") + "/gen=000001"
    stored = spark.read.parquet(first_gen + "/*")
    assert stored.schema["name"].metadata.get("comment") == "The name."


def test_uncommitted_attempt_is_invisible_and_batches_are_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    df = spark.createDataFrame([(1,), (2,)], "id long")
    assert store.append_batch(df, "t", "b1")
    assert not store.append_batch(df, "t", "b1")
    gen = store.table_path("t") + "/gen=000001"
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        spark.createDataFrame([(99,)], "id long").write.parquet(gen + "/batch=b2.crashed")
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert values(store.read("t"), "id") == [1, 2]
    assert store.append_batch(spark.createDataFrame([(3,)], "id long"), "t", "b2")
    assert values(store.read("t"), "id") == [1, 2, 3]


# -- loads -----------------------------------------------------------------------------------------
def _fact_inputs(spark, rows, log):
    raw_schema = "id long, created_at timestamp_ntz, status string, canceled_at timestamp_ntz"
    raw = spark.createDataFrame(rows, raw_schema)
    feed = raw.select(
        "id", F.lit(None).cast("long").alias("calendar_id"), F.lit(7).cast("long").alias("patient_id"),
        F.lit(1).cast("long").alias("doctor_id"), "created_at",
        *[F.lit(None).cast(t).alias(c) for c, t in
          [("start_at", "timestamp_ntz"), ("end_at", "timestamp_ntz"), ("duration", "int"),
           ("service", "string"), ("source", "string")]],
        "canceled_at", "status", F.lit("Patient").alias("booked_by"),
    )
    empty = feed.limit(0)
    change_log = spark.createDataFrame(log, "original_booking_id long, booking_id long")
    return staging.stage_bookings(feed), staging.stage_bookings(empty), change_log


def test_incremental_load_only_inserts_until_a_full_refresh(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    t = dt.datetime(2024, 1, 5)
    run1 = _fact_inputs(spark, [(1, t, "booked", None), (2, t, "booked", None)], [(1, 1), (2, 2)])
    later = _fact_inputs(spark, [(2, t, "canceled", t), (3, t, "booked", None)], [(2, 2), (3, 3)])
    loads.incremental_booking_load(store, *run1, "run-1")
    loads.incremental_booking_load(store, *later, "run-2")
    stored = loads.incremental_booking_load(store, *later, "run-3")
    assert values(stored, "booking_id") == [1, 2, 3]
    assert stored.filter("booking_id = 2").first()["status"] == "booked"
    refreshed = loads.full_refresh_booking_fact(store, *later)
    assert refreshed.filter("booking_id = 2").first()["status"] == "canceled"


def test_merged_state_equals_latest_events_whatever_the_batching(spark, tmp_path):
    t = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    events = [(1, t[0], "moved", None), (2, t[1], "booked", None), (3, t[2], "booked", None),
              (4, t[3], "booked", None), (5, t[4], "booked", None)]
    log = [(1, 1), (1, 2), (3, 3), (3, 4), (5, 5)]
    everything = _fact_inputs(spark, events, log)
    expected = {tuple(r) for r in bookings.latest_booking_event(bookings.fact_bookings(*everything)).collect()}

    # Batches where the log row joining event 4 to chain 3 arrives after event 4 itself.
    batches = [([events[0], events[3]], [(1, 1)]), ([events[1], events[2]], [(1, 2), (3, 3)]),
               ([events[4]], [(3, 4), (5, 5)])]
    store = TableStore(spark, str(tmp_path / "merged"))
    for i, (ev, lg) in enumerate(batches):
        state = loads.merge_latest_booking_state(store, *_fact_inputs(spark, ev, lg), f"b{i}")
    assert {tuple(r) for r in state.collect()} == expected

    one_batch = TableStore(spark, str(tmp_path / "one"))
    state = loads.merge_latest_booking_state(one_batch, *everything, "all")
    assert {tuple(r) for r in state.collect()} == expected


def test_first_merged_state_holds_events_kept_by_an_interrupted_merge(spark, tmp_path):
    t = dt.datetime(2024, 1, 5)
    store = TableStore(spark, str(tmp_path / "store"))
    feed, _, log = _fact_inputs(spark, [(1, t, "booked", None)], [(1, 1)])
    # The merge of this batch ended before it wrote a state.
    store.append_batch(feed.select(*bookings.EVENT_COLUMNS), f"{loads.LATEST_STATE_TABLE}__events", "b0")
    store.append_batch(log, f"{loads.LATEST_STATE_TABLE}__log", "b0")
    state = loads.merge_latest_booking_state(store, *_fact_inputs(spark, [(2, t, "booked", None)], [(2, 2)]), "b1")
    assert values(state, "chain_id") == [1, 2]


def test_a_merge_reads_each_delivered_row_once(spark, tmp_path):
    t = dt.datetime(2024, 1, 5)
    reads = {"events": spark.sparkContext.accumulator(0), "log": spark.sparkContext.accumulator(0)}

    def counted(df, table):
        def count(booking_id, seen=reads[table]):
            seen.add(1)
            return booking_id

        return df.withColumn("booking_id", F.udf(count, "long")("booking_id"))

    store = TableStore(spark, str(tmp_path / "store"))
    loads.merge_latest_booking_state(store, *_fact_inputs(spark, [(1, t, "booked", None)], [(1, 1)]), "b0")
    # Event 2 comes twice and moves booking 1; one made-up event has no id.
    moved = (2, t + dt.timedelta(days=1), "moved", None)
    feed, empty, log = _fact_inputs(spark, [moved, moved, (3, t, "booked", None), (None, t, "booked", None)], [(1, 2), (1, 2)])
    for _ in range(2):  # the same batch again changes nothing
        state = loads.merge_latest_booking_state(store, counted(feed, "events"), empty, counted(log, "log"), "b1")
        assert {(r.chain_id, r.booking_id) for r in state.collect()} == {(1, 2), (3, 3)}
        assert {table: seen.value for table, seen in reads.items()} == {"events": 4, "log": 2}


def test_few_chain_ids_leave_the_history_unshuffled(spark, tmp_path, monkeypatch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    t = dt.datetime(2024, 1, 5)
    try:
        for limit, shuffled in ((2, False), (1, True)):
            monkeypatch.setattr(loads, "BROADCAST_IDS", limit)
            ids = loads.stored_ids(spark.range(2).withColumnRenamed("id", "booking_id"))
            history = spark.range(9).withColumnRenamed("id", "booking_id").join(ids, "booking_id", "left_semi")
            plan = history._jdf.queryExecution().executedPlan().toString()
            assert values(history, "booking_id") == [0, 1] and ("hashpartitioning" in plan) == shuffled
            # Either way, event 2 joins chain 1 when its log row arrives.
            store = TableStore(spark, str(tmp_path / f"limit-{limit}"))
            loads.merge_latest_booking_state(store, *_fact_inputs(spark, [(1, t, "moved", None), (2, t, "booked", None)], [(1, 1)]), "b0")
            state = loads.merge_latest_booking_state(store, *_fact_inputs(spark, [(3, t, "booked", None)], [(1, 2)]), "b1")
            assert {(r.chain_id, r.booking_id) for r in state.collect()} == {(1, 2), (3, 3)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


# -- approximate counts -----------------------------------------------------------------------
def test_approximate_patient_counts_stay_close(spark, data_root):
    models = BookingModels(spark, str(data_root / "sf0.01"), "2025-01-15")
    scope = models.doctor_booking_scope
    exact = scope.groupBy("doctor_id", "booking_month").agg(F.count_distinct("patient_id").alias("n"))
    joined = approx.approx_doctor_unique_patients(scope).join(exact, ["doctor_id", "booking_month"])
    for row in joined.collect():
        if row["n"] <= 20:
            assert row["approx_unique_patients"] == row["n"]
        else:
            assert abs(row["approx_unique_patients"] - row["n"]) <= 0.1 * row["n"]
    pscope = models.patient_booking_scope
    exact_m = pscope.groupBy("booking_month").agg(F.count_distinct("patient_id").alias("n"))
    joined_m = approx.approx_monthly_active_patients(pscope).join(exact_m, "booking_month")
    assert joined_m.count() == exact_m.count()
    for row in joined_m.collect():
        assert abs(row["approx_active_patients"] - row["n"]) <= 0.05 * row["n"]
