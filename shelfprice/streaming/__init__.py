"""Structured Streaming jobs: ingest, transform, title counts and scoring.

Each job reads a folder of Parquet files as a stream (new files are new
input), keeps a checkpoint, and writes an exactly-once sink: either the file
sink, whose log commits each micro-batch once, or ``foreachBatch`` writing a
folder per batch id, which a replayed batch overwrites with the same rows.
A restart from the checkpoint therefore neither loses nor repeats rows.
"""
