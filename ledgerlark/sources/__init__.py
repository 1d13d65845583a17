"""Readers for the ledger tables and raw inputs."""

from ledgerlark.sources.tables import read_table
