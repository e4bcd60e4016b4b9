"""Runnable queries: each takes (spark, ledger_dir) and returns a DataFrame."""
