"""Structured Streaming jobs: envelope ingest, the watermarked moving average and price alerts."""
