"""Structured Streaming jobs over arriving readings and requests.

Every job keeps its progress in a checkpoint folder and writes through sinks that are either
exactly-once (the file sink) or idempotent per micro-batch (``foreachBatch`` writing one folder
per batch id, replaced whole on a retry), so a stop and restart neither loses nor repeats work.
"""
