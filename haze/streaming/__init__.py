"""Structured Streaming ingestion: line files to a watermarked, checkpointed wide sink."""
