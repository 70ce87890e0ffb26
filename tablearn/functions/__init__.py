"""Builders for row-level and aggregate expressions, returned as Spark SQL strings.

Strings work in ``selectExpr``, ``where``, ``F.expr`` and SQL statements alike, and an expression
with hundreds of terms takes a single JVM call instead of one call per operator.
"""
