"""Typed ledger scans, request feeds and sinks (CSV, JDBC, snapshots)."""
