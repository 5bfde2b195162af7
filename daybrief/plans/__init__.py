"""Query plans over a data folder: each public function takes (spark, folder) and returns a DataFrame.

A data folder holds one Parquet dataset per table (places, readings, payloads, run_log,
profiles, brief_requests). Parameters such as the reporting instant are keyword arguments.
"""
