"""DataFrame-to-DataFrame operators of the ledger engine."""
