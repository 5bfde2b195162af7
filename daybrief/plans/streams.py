"""Streaming plans: each streams one table of a data folder through its job until all available
input is processed, then returns the stored result."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from daybrief import weather
from daybrief.functions.clock import instant
from daybrief.operators import flatten
from daybrief.operators.runs import event_maxima
from daybrief.plans import base
from daybrief.session import new_workspace
from daybrief.sources import store
from daybrief.sources.store import MART_SCHEMA, Workspace
from daybrief.sources.tables import read_table, table_path
from daybrief.streaming import jobs, silences, state
from daybrief.streaming.sources import stream_files


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as a stream, whether it is stored as one file or as a folder of files."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    path, files = store.hadoop_path(spark, table_path(folder, name))
    if files.getFileStatus(path).isDirectory():
        return stream_files(spark, table_path(folder, name), "*.parquet", schema)
    return stream_files(spark, folder, f"{name}.parquet", schema)


def _run(query) -> None:
    query.awaitTermination()


def stream_raw_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table kept current from the readings log read as a stream."""
    ws = Workspace(new_workspace(spark, "stream-raw"))
    _run(jobs.readings_job(spark, _stream(spark, folder, "readings"), ws, ws.path("_checkpoint")))
    return state.read_raw(spark, ws).select(*weather.RAW_COLUMNS)


def stream_daily_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The mart kept current, touched day by touched day, from the readings stream."""
    ws = Workspace(new_workspace(spark, "stream-mart"))
    _run(jobs.readings_job(spark, _stream(spark, folder, "readings"), ws, ws.path("_checkpoint"), with_mart=True))
    return store.read_stored(spark, ws.mart, MART_SCHEMA).select(*weather.MART_COLUMNS)


def stream_gate_by_location(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Per-place gates kept current from the readings stream."""
    ws = Workspace(new_workspace(spark, "stream-gate"))
    query = jobs.readings_job(
        spark,
        _stream(spark, folder, "readings"),
        ws,
        ws.path("_checkpoint"),
        places=base.places(spark, folder),
        as_of=instant(as_of),
    )
    _run(query)
    return state.read_gates(spark, ws)


def stream_run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The run ledger folded from the run events stream."""
    ws = Workspace(new_workspace(spark, "stream-ledger"))
    events = _stream(spark, folder, "run_log")
    _run(jobs.ledger_job(spark, events, ws, ws.path("_checkpoint")))
    schema = event_maxima(read_table(spark, folder, "run_log")).schema
    return jobs.read_ledger(spark, ws, schema)


def stream_payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined payloads split off a payload stream."""
    ws = Workspace(new_workspace(spark, "stream-quarantine"))
    _run(jobs.quarantine_job(spark, _stream(spark, folder, "payloads"), ws, ws.path("_checkpoint")))
    return jobs.read_split(spark, ws.quarantine, flatten.QUARANTINE_SCHEMA)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The raw table after streaming every payload on top of the resolved readings log."""
    ws = Workspace(new_workspace(spark, "incremental"))
    query = jobs.incremental_job(
        spark, _stream(spark, folder, "payloads"), base.readings(spark, folder), ws, ws.path("_checkpoint")
    )
    _run(query)
    return state.read_raw(spark, ws).select(*weather.RAW_COLUMNS)


def silence_alarms(spark: SparkSession, folder: str, as_of: str = base.AS_OF) -> DataFrame:
    """Every silence of more than 8 hours of each place, with the alarms it raised up to as_of."""
    ws = Workspace(new_workspace(spark, "silences"))
    until = dt.datetime.fromisoformat(as_of)
    _run(silences.silence_job(spark, _stream(spark, folder, "readings"), ws, ws.path("_checkpoint"), until))
    return silences.read_silences(spark, ws, base.places(spark, folder))
