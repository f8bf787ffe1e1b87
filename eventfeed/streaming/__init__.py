"""Checkpointed streaming jobs: the continuous feed and stateful aggregations."""
