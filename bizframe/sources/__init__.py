"""Readers and writers: table scans, CSV export parsing, snapshots and layouts."""
