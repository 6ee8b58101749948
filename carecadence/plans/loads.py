"""Loads of the booking fact and of the chain-state table.

The fact loads only insert: the first run writes every row, later runs add rows whose key is
not stored yet, so a late cancellation or a late log row for a stored id reaches the fact only
through a full refresh. Every load is one batch of the table store, named by the caller (for
example the load's cut-off time): a batch that already committed is skipped and an interrupted
attempt is invisible, so rerunning a load after any failure ends with the table as if the load
had run once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.operators import bookings
from carecadence.operators.skew import splittable_join
from carecadence.settings import materialize
from carecadence.sources.store import TableStore

# So many new ids fit into every task's memory; more are joined through a shuffle.
BROADCAST_IDS = 1_000_000
BOOKING_FACT_TABLE = "core/fact_bookings"
LATEST_STATE_TABLE = "core/latest_booking_state"


def incremental_append(
    store: TableStore,
    df: DataFrame,
    name: str,
    key: str,
    batch_id: str,
    full_refresh: bool = False,
    description: str | None = None,
    column_comments: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load ``df`` into table ``name`` by ``key`` and return the stored table.

    Absent table: all rows are written. Present table: only rows whose key is not stored are
    appended (every such row, repeats of one key within the batch included). Stored rows are
    never changed. ``full_refresh`` replaces the table with ``df`` instead.
    """
    if full_refresh:
        return store.overwrite(df, name, description, column_comments)
    if batch_id in store.committed_batch_ids(name):
        return store.read(name)
    if not store.exists(name):
        store.append_batch(df, name, batch_id, description, column_comments)
        return store.read(name)
    stored_keys = store.read(name).select(key)
    store.append_batch(bookings.unseen_rows(df, stored_keys, key), name, batch_id)
    return store.read(name)


def unseen_fact_rows(stored: DataFrame, marketplace: DataFrame, external: DataFrame, change_log: DataFrame) -> DataFrame:
    """Fact rows of the events whose id ``stored`` lacks.

    The new ids are found first, from id columns alone. A day brings few of them, so they are sent to the
    scans of the feeds and the log, and no older event is shuffled or joined.
    """
    events = bookings.union_booking_feeds(marketplace, external).select(*bookings.EVENT_COLUMNS)
    ids = materialize(bookings.unseen_rows(events.select("booking_id").distinct(), stored, "booking_id"))
    few = ids.count() <= BROADCAST_IDS
    ids = ids.select(F.col("booking_id").alias("_new_id"))
    ids = F.broadcast(ids) if few else ids
    is_new = F.col("booking_id").eqNullSafe(F.col("_new_id"))
    return bookings.fact_from_events(events.join(ids, is_new, "left_semi"), change_log.join(ids, is_new, "left_semi"))


def incremental_booking_load(
    store: TableStore,
    marketplace: DataFrame,
    external: DataFrame,
    change_log: DataFrame,
    batch_id: str,
    full_refresh: bool = False,
    table: str = BOOKING_FACT_TABLE,
) -> DataFrame:
    """Daily load of the booking fact from staged feeds and change log rows."""
    if store.exists(table) and not full_refresh:
        if batch_id not in store.committed_batch_ids(table):
            new = unseen_fact_rows(store.read(table), marketplace, external, change_log)
            store.append_batch(new, table, batch_id)
        return store.read(table).select(*bookings.FACT_COLUMNS)
    fact = bookings.fact_bookings(marketplace, external, change_log)
    description, comments = bookings.FACT_DESCRIPTION
    return incremental_append(
        store, fact, table, "booking_id", batch_id, full_refresh, description, comments
    ).select(*bookings.FACT_COLUMNS)


def full_refresh_booking_fact(
    store: TableStore,
    marketplace: DataFrame,
    external: DataFrame,
    change_log: DataFrame,
    table: str = BOOKING_FACT_TABLE,
) -> DataFrame:
    """Rebuild the booking fact from all rows, whatever the table holds; late log rows and
    cancellations of stored ids take effect."""
    return incremental_booking_load(
        store, marketplace, external, change_log, "full", full_refresh=True, table=table
    )


def stored_ids(ids: DataFrame) -> DataFrame:
    """``ids``, computed once. Few of them go whole to the scans they are joined with, so that a table's
    other rows are not shuffled."""
    ids = materialize(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def merge_latest_booking_state(
    store: TableStore,
    marketplace: DataFrame,
    external: DataFrame,
    change_log: DataFrame,
    batch_id: str,
    table: str = LATEST_STATE_TABLE,
) -> DataFrame:
    """Upsert one batch of feed and log rows into the chain-state table (one row per chain, its
    latest event) and return the new state.

    Events and log rows are kept in two append-only companion tables so that a chain can be
    re-evaluated when a late log row moves an event into it. Only chains the batch can touch are
    recomputed: the roots its events and log rows name, and each touched event's own id (the
    chain it formed while unlogged). All other state rows are carried over unchanged, and the
    new state is written as a new generation, so a failed merge leaves the previous state
    readable. Rerunning a batch appends nothing twice and recomputes the same chains, so the
    state ends the same.
    """
    events_table, log_table = f"{table}__events", f"{table}__log"
    # The state depends only on distinct events and log rows, so repeats within a batch are
    # folded (map-side) before they are stored: a much re-delivered id adds one row per batch.
    batch_events = (
        bookings.union_booking_feeds(marketplace, external)
        .select(*bookings.EVENT_COLUMNS)
        .dropDuplicates()
    )
    batch_log = change_log.select("original_booking_id", "booking_id").dropDuplicates()
    store.append_batch(batch_events, events_table, batch_id)
    store.append_batch(batch_log, log_table, batch_id)

    events = store.read(events_table)
    log = store.read(log_table)
    if not store.exists(table):
        # Without a state every chain is new.
        state = bookings.latest_booking_event(bookings.fact_from_events(events, log))
        store.overwrite(state.select(*bookings.LATEST_COLUMNS), table)
        return store.read(table)
    # The batch's ids are read from the stored batch, so the deliveries are read only once. A missing id
    # joins no chain; without it both uses below are the same plan, which Spark computes once.
    touched = (
        store.read(events_table, batch_id)
        .select("booking_id")
        .unionByName(store.read(log_table, batch_id).select("booking_id"))
        .filter(F.col("booking_id").isNotNull())
        .distinct()
    )
    # Chains a touched event belongs to now (its roots) or belonged to while unlogged (itself).
    # Their ids are stored, since every step below reads them.
    affected = stored_ids(
        log.join(touched, "booking_id", "left_semi")
        .select(F.col("original_booking_id").alias("chain_id"))
        .unionByName(touched.select(F.col("booking_id").alias("chain_id")))
        .distinct()
    )
    # Members of affected chains: logged events whose root is affected, and the affected ids
    # themselves (which form their own chain when unlogged).
    member_log = splittable_join(
        log,
        affected.withColumnRenamed("chain_id", "original_booking_id"),
        "original_booking_id",
        "left_semi",
    )
    member_ids = stored_ids(
        member_log.select("booking_id")
        .unionByName(affected.select(F.col("chain_id").alias("booking_id")))
        .distinct()
    )
    member_events = events.join(member_ids, "booking_id", "left_semi")
    member_fact = bookings.fact_from_events(
        member_events, log.join(member_ids, "booking_id", "left_semi")
    )
    recomputed = bookings.latest_booking_event(member_fact).join(affected, "chain_id", "left_semi")

    kept = store.read(table).join(affected, "chain_id", "left_anti")
    state = kept.unionByName(recomputed.select(*kept.columns))
    store.overwrite(state.select(*bookings.LATEST_COLUMNS), table)
    return store.read(table)
