"""Column expressions: parsing, names, geometry, colours and text formats."""
