"""Column expressions shared by the operators: vector distances and cell codecs."""
