"""Structured Streaming jobs: purchases, customer versions and feed files
processed as they land, with checkpointed progress and idempotent sinks."""
