"""Readers, writers and ingestion of the input tables."""
