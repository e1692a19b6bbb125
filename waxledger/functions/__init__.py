"""Column expressions for parsing numbers and delimited text, normalizing names and handling time."""
