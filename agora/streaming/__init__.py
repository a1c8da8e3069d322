"""Structured Streaming jobs: live vote state, tallies and top feed, the vote
quarantine, open sessions, request attribution and submission ingest.

No watermark is used: votes and sessions never expire, so a late row counts
and loses only to a newer row for the same key.  Every sink is retry-safe:
either Spark's file sink (exactly once through its commit log) or a
``foreachBatch`` writer that overwrites the folder of its own batch id.
"""
