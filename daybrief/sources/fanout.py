"""Payload acquisition: one forecast document per place.

Online, places are spread over tasks and each task calls the forecast service for its places
through a transport (``mapInPandas``), emitting the body or the error per place; fetched
documents must be archived before reuse, because recomputing the plan would fetch again.
Offline, the newest archived document of each place stands in for the fetch.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief import weather

FETCH_SCHEMA = "place_id bigint, location_name string, body string, error string"
HOURLY_FIELDS = "temperature_2m,precipitation_probability,wind_speed_10m"
FETCH_TIMEOUT_SECONDS = 20


@dataclass(frozen=True)
class HttpTransport:
    """GET base_url with the place's latitude, longitude and timezone plus fixed parameters."""

    base_url: str
    params: dict[str, str] = field(default_factory=lambda: {"hourly": HOURLY_FIELDS, "forecast_days": "2"})
    timeout: float = FETCH_TIMEOUT_SECONDS

    def __call__(self, latitude: float, longitude: float, timezone: str) -> str:
        query = {"latitude": latitude, "longitude": longitude, "timezone": timezone, **self.params}
        url = f"{self.base_url}?{urllib.parse.urlencode(query)}"
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            body = response.read().decode("utf-8")
        json.loads(body)
        return body


def _fetcher(transport: Callable[[float, float, str], str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places in batches:
            bodies, errors = [], []
            for lat, lon, tz in zip(places["latitude"], places["longitude"], places["timezone"]):
                try:
                    if pd.isna(lat) or pd.isna(lon):
                        raise ValueError("the place has no coordinates")
                    bodies.append(transport(lat, lon, tz))
                    errors.append(None)
                except Exception as e:  # one failed place must not fail the others
                    bodies.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame(
                {"place_id": places["place_id"], "location_name": places["name"], "body": bodies, "error": errors}
            )

    return fetch


def fetch_payloads(places: DataFrame, transport: Callable[[float, float, str], str], tasks: int) -> DataFrame:
    """Body or error per place, fetched by ``tasks`` parallel tasks."""
    return places.select("place_id", "name", "latitude", "longitude", "timezone").repartition(tasks).mapInPandas(
        _fetcher(transport), FETCH_SCHEMA
    )


def replay_payloads(places: DataFrame, archived: DataFrame) -> DataFrame:
    """Offline fetch: each place's newest archived document, or an error if it has none."""
    newest = F.row_number().over(Window.partitionBy("location_name").orderBy(F.desc("fetched_at"), F.desc("payload_id")))
    latest = archived.withColumn("_n", newest).filter(F.col("_n") == 1).select("location_name", "body")
    joined = places.join(latest, places["name"] == latest["location_name"], "left")
    return joined.select(
        "place_id",
        F.col("name").alias("location_name"),
        "body",
        F.when(F.col("body").isNull(), F.lit("no archived document for this place")).alias("error"),
    )
