"""Reading and validating input tables, and storing job outputs."""
