"""Streaming jobs that incrementally update tables as Parquet files arrive in a directory.

Each job keeps its checkpoint in the output directory. Restarted with the same directory, it resumes
and processes every file exactly once. Late data is never dropped.
"""
