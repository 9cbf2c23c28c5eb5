"""Structured Streaming jobs: intake, lifecycle, ward counts, dispatch and outbox delivery.

Each job reads a table folder as a file stream, checkpoints its progress (and
state) in a folder it is given, and writes every micro-batch's output to
``<out>/<sink>/batch_id=<n>`` in overwrite mode, so a retried batch replaces
its own files instead of adding to them.
"""
