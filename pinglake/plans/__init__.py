"""Batch jobs: daily export, lake refresh, ingest and archive maintenance."""
