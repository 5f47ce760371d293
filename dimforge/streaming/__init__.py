"""Structured Streaming versions of the incremental jobs.

Each job reads its input table as a file stream, keeps progress (and any
aggregation state) in a checkpoint under the job's workspace, and writes a
table that restarts resume from without losing or repeating rows.
"""
