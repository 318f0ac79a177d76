"""Shared building blocks of the reports: labelled facts, measures, quality checks, sinks."""
