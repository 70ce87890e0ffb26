"""Batch jobs, grouped by domain.

A job is a function that takes ``(spark, data)`` and returns a DataFrame. Jobs that write tables also
take an ``output`` directory. Jobs expressible in SQL have a reference ``<job>.sql`` alongside them.
"""
