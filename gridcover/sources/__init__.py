"""Readers and writers: Parquet tables, JSON-lines envelopes, template files, archive and topic."""
