"""Column expressions: contract casts and text standardisation rules."""
