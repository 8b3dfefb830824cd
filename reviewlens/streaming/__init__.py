"""Structured Streaming jobs.

Each job reads an input table as a file stream, processes the available data in micro-batches and
returns its persisted result. Checkpoints are stored in ``output_dir``, so a restart or scheduled run
with the same directory resumes with exactly the unprocessed input. No job uses a watermark, so
late-arriving rows are never dropped.
"""
