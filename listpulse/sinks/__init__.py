"""Sinks: the snapshot history table and other written tables."""
