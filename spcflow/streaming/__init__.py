"""Structured Streaming jobs: change feeds, running counts, routing and signal ingest.

Every job reads files with a declared schema, keeps its progress in a checkpoint
folder (so a stop and restart neither loses nor repeats input) and writes to a
sink that is exactly-once under retries.
"""
