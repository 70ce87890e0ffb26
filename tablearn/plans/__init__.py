"""Query plan building blocks that are safe on large and skewed data.

Operators use these instead of calling ``collect``, ``broadcast`` or ``checkpoint`` on data of
unknown size, or sorting a whole table in an unpartitioned window.
"""
