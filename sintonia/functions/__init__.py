"""Column expressions: keyword matching, text presentation, paths and form fields."""
