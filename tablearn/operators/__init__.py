"""Reusable DataFrame transformations. Table names and paths are supplied by the calling jobs."""
