"""Column expressions shared by the operators: parsing, normalising, paths."""
