"""Structured Streaming jobs that ingest landed files and resume from their checkpoints."""
