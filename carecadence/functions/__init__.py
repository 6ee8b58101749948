"""Column expressions and small generated relations (the date spine)."""
