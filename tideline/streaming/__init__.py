"""Structured Streaming forms of the jobs: keyed state, timers, checkpoints and sinks."""
