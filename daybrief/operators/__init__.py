"""DataFrame operators: latest row per key, keyed merge, flattening, rollups, checks, verdicts."""
