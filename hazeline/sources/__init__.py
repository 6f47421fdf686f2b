"""Readers and writers for stored tables, raw station files, event logs and job outputs."""
