"""Readers and writers: declared-schema table scans, request bodies, and table outputs."""
