"""Streaming jobs that incrementally update a stored table as files are added to an input table.

Corrections can arrive weeks late and must not be dropped, so no job uses a watermark. Row-level state is stored in
partitioned warehouse tables rather than in executor memory, and each micro-batch rewrites only the affected
partitions. All writes are idempotent, so a job resumes from its checkpoint without losing or double-counting rows.
Each job returns its output table once the stream terminates.
"""
