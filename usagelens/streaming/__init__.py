"""Incremental versions of the reports over files that keep arriving."""
