"""Readers and writers: snapshot tables, the request log, JSON dumps and photos."""
