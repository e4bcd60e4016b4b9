"""DataFrame operators: reports, searches, ledger rules and batch jobs."""
