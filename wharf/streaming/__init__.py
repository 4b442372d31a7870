"""Structured Streaming jobs over landing folders of Parquet files.

Each ``start_*`` function starts a checkpointed query that processes every
landed, unprocessed file and stops (an ``availableNow`` trigger); run it on
a schedule or after each landing. Restarts resume from the checkpoint.
"""
