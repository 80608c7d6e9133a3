"""Column expressions: parsing, time, congestion classes, geometry and delimited text."""
