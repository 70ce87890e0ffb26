"""Text corpus preprocessing for language model training.

The operators take DataFrames. Documents need ``doc_id`` and ``text`` and may have other columns.
``jobs`` applies each operator to its input table, and ``python -m tablearn.llm`` runs those jobs.

Unless an operator documents otherwise, null text is treated as empty, rows with the same ``doc_id``
but different text are separate documents, duplicate rows each get the same result, empty input
produces empty output, and an output column replaces an input column of the same name.
"""
