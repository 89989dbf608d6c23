"""Readers and writers: project tables, zones, the catalog and landed JSON."""
