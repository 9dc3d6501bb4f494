"""Structured Streaming jobs: files are folded into tables as they land.

Every job reads a landing folder with a file source (new files only,
oldest first, tracked in a durable checkpoint), and writes each micro-batch
with ``foreachBatch`` through an idempotent, keyed upsert, so a replayed
batch after a restart changes nothing. No watermark is used: corrections
may arrive arbitrarily late and must still apply.
"""
