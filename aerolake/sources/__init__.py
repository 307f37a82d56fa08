"""Readers and writers: the given tables, raw files, stored layers and warehouse tables."""
