"""Structured Streaming ingestion: the stats feed and league snapshots as
streams of arriving files, applied per micro-batch with versioned upserts so
that replays, restarts and out-of-order arrival leave the same tables."""
