"""Readers and writers: archive tables, delimited text, the raw feed and result folders."""
