"""Structured Streaming jobs: invoice quarantine, live MRR and incremental raw loads."""
