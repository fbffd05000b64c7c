"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads new files as they land, keeps its progress in a checkpoint
folder, and writes results so that a stop and restart from the checkpoint
neither loses nor repeats a micro-batch.
"""
