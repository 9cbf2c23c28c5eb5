"""Whole-job plans: the SQL catalog and the replay of the request log over a snapshot."""
