"""Column expressions: hash keys, audit columns and derived keys and sizes."""
