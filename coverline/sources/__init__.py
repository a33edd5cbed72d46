"""Readers and writers for declared tables, delimited files, CSV exports and the job output store."""
