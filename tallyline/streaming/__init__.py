"""Structured Streaming forms of the pipeline: checkpointed, resumable, replayable."""
