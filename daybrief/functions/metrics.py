"""Row counts reported by a query while it runs, through ``DataFrame.observe``."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation


def observed(observation: Observation, name: str) -> int:
    """The observed figure, or 0 when the observed branch never ran.

    Adaptive execution removes branches it proves empty, and their observation then stays
    unfilled; no rows flowed through such a branch.
    """
    try:
        row = observation.get
    except Py4JJavaError:
        return 0
    return int(row.get(name) or 0)
