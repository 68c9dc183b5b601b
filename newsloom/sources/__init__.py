"""Readers and writers for tables, payloads, lookup data and HTTP sources."""
