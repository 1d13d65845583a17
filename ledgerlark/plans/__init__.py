"""Jobs: each reads the ledger tables under a folder and returns (or writes) its result."""
