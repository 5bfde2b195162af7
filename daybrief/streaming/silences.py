"""Alarms for places that stopped sending: a warning after 8 hours without a load, a failure after 24.

The state of a place is its stretches of arrivals at most 8 hours apart; the gaps between them are
its silences. A late arrival extends, joins or adds a stretch, so it shortens, ends or splits the
silence it falls into, however old that is. A timer wakes the place when its next alarm is due.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from daybrief.functions.clock import MICROS_PER_HOUR, instant
from daybrief.sources import store
from daybrief.sources.store import Workspace

WARN_MICROS = 8 * MICROS_PER_HOUR
FAIL_MICROS = 24 * MICROS_PER_HOUR
TIMES = ["silent_since", "warned_at", "failed_at", "resumed_at"]
# One row per silence. Every place heard from also has one row without times.
SILENCE_SCHEMA = T.StructType(
    [T.StructField("location_name", T.StringType())] + [T.StructField(name, T.TimestampNTZType()) for name in TIMES]
)
STATE_SCHEMA = "firsts array<bigint>, lasts array<bigint>, judged_at bigint"
BUCKETS = ["key_bucket"]

Stretch = tuple[int, int]


def join_arrivals(stretches: Iterable[Stretch], arrivals: Iterable[int]) -> list[Stretch]:
    """The stretches with further arrivals in them; those at most 8 hours apart become one."""
    joined: list[Stretch] = []
    for first, last in sorted([*stretches, *((at, at) for at in arrivals)]):
        if joined and first - joined[-1][1] <= WARN_MICROS:
            joined[-1] = (joined[-1][0], max(joined[-1][1], last))
        else:
            joined.append((first, last))
    return joined


def silences(stretches: list[Stretch], now: int) -> list[tuple[int, int, int | None, int | None]]:
    """(silent_since, warned_at, failed_at, resumed_at) of every silence of more than 8 hours at now."""
    found = []
    for i, (_, since) in enumerate(stretches):
        resumed = stretches[i + 1][0] if i + 1 < len(stretches) else None
        length = (now if resumed is None else resumed) - since
        if length > WARN_MICROS:
            found.append((since, since + WARN_MICROS, since + FAIL_MICROS if length > FAIL_MICROS else None, resumed))
    return found


def next_alarm(last: int, now: int) -> int | None:
    """When the next alarm is due if nothing arrives after last; null once both were raised."""
    return next((last + limit for limit in (WARN_MICROS, FAIL_MICROS) if now - last <= limit), None)


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each load once per batch, so a place with many rows sends few of them to its state."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def _watch(until: int | None):
    """The state update of one place: judged now and again when its next alarm is due, or only at until."""

    def update(key: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        firsts, lasts, judged_at = state.get if state.exists else ([], [], 0)
        known = list(zip(firsts, lasts))
        arrivals: set[int] = set()
        if not state.hasTimedOut:
            for frame in frames:
                arrivals.update(frame["ingested_at"].astype("datetime64[us]").astype("int64").tolist())
        now = state.getCurrentProcessingTimeMs() * 1000 if until is None else until
        stretches = join_arrivals(known, arrivals)
        state.update(([s[0] for s in stretches], [s[1] for s in stretches], now))
        due = next_alarm(stretches[-1][1], now) if until is None else None
        if due is not None:
            state.setTimeoutDuration((due - now) // 1000 + 1)
        found = silences(stretches, now)
        if not known or found != silences(known, judged_at):
            rows = np.array([(None,) * len(TIMES), *found], dtype="datetime64[us]")
            times = pd.DataFrame(rows, columns=TIMES)
            times.insert(0, "location_name", key[0])
            yield times

    return update


def silence_job(
    spark: SparkSession,
    readings: DataFrame,
    ws: Workspace,
    checkpoint: str,
    until: dt.datetime | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the table of silences current from a stream of readings, in whatever order they come.

    A watch runs on until it is stopped, and its timers raise alarms without any new data. With until,
    a past instant (naive UTC), the job replays what is there and ends: later loads don't count, and
    silences are judged as they stood then. A micro-batch replaces all rows of the places it changed,
    so repeating it changes nothing.
    """
    path = ws.path("silences")
    store.create_table(spark, path, SILENCE_SCHEMA, BUCKETS)
    loads = readings.select("location_name", "ingested_at").dropna()
    end = None
    if until is not None:
        loads = loads.where(F.col("ingested_at") <= instant(until))
        end = int(until.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + until.microsecond
    timers = GroupStateTimeout.ProcessingTimeTimeout if until is None else GroupStateTimeout.NoTimeout
    default = {"processingTime": "1 minute"} if until is None else {"availableNow": True}
    changed = (
        loads.mapInArrow(_distinct, loads.schema)
        .groupBy("location_name")
        .applyInPandasWithState(_watch(end), SILENCE_SCHEMA, STATE_SCHEMA, "update", timers)
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = store.with_key_bucket(batch, "location_name").persist()
        try:
            if fresh.isEmpty():
                return
            buckets = fresh.select(*BUCKETS).distinct()
            old = store.read_partitions(session, path, SILENCE_SCHEMA, buckets, BUCKETS)
            content = old.join(fresh.select("location_name").distinct(), "location_name", "left_anti").unionByName(fresh)
            store.rewrite_partitions(session, content, buckets, path, f"b{batch_id}", SILENCE_SCHEMA, BUCKETS)
        finally:
            fresh.unpersist()

    return (
        changed.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or default))
        .start()
    )


def read_silences(spark: SparkSession, ws: Workspace, places: DataFrame) -> DataFrame:
    """The silences of every place; a place never heard from has one row without times."""
    found = store.read_stored(spark, ws.path("silences"), SILENCE_SCHEMA, BUCKETS)
    return (
        places.join(found, places.name == found.location_name, "left")
        .where(F.col("location_name").isNull() | F.col("silent_since").isNotNull())
        .select("place_id", "name", *TIMES)
    )
