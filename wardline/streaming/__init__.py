"""Streaming jobs with checkpoints and idempotent micro-batch sinks."""
