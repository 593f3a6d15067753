"""Incremental, resumable jobs over tick streams (Structured Streaming, foreachBatch)."""
