"""Structured Streaming jobs with checkpointed, restartable progress."""
