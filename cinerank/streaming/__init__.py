"""Structured Streaming jobs: continuous ingest of landed files, request answering and model
refresh. Each runs ``foreachBatch`` with a checkpoint, so a stopped or failed query resumes
from its last committed batch, and every write is idempotent per batch."""
