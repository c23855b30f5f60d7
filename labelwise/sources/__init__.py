"""Reading tables and raw delimited text, and writing comma-separated files."""
