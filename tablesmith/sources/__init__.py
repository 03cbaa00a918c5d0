"""Readers, series sources and sinks."""
