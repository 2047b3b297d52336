"""Structured Streaming jobs that update tables incrementally.

Rows can arrive arbitrarily late, so no job uses a watermark: state is stored in RocksDB and is never evicted. Every job
takes streaming DataFrames and an ``Outputs`` directory and returns the started query. When restarted with the same
directory, a job resumes from its checkpoint, and tables skip batches that have already been committed.
"""
