"""Structured Streaming jobs: document and sheet feeds applied as restartable micro-batches."""
