"""Readers and writers: declared-schema scans, typed storage and exports."""
