"""Structured Streaming jobs. See :mod:`feedtide.streaming.job` for how they are run."""
