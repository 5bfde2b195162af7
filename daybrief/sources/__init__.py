"""Scans, sources and sinks: input tables, payload documents, the archive and stored tables."""
