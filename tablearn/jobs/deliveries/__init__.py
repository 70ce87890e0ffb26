"""Jobs that profile, validate and load delivered CSV files."""
