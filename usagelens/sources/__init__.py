"""Readers and writers: stored tables, accounting exports, log files and
report-macro files."""
