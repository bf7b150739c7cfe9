"""Readers and writers: the given tables, the raw zone, silver and the warehouse tables."""
