"""Streaming jobs that incrementally update a table or model as files arrive.

Each run processes all available data and then stops. When rerun with the same ``output``, a job
resumes where it left off, even mid-batch, with exactly-once semantics. Late data is always
accepted, so there are no watermarks.
"""
