"""Column expressions: text, numbers, dates and volumes, and point geometries."""
