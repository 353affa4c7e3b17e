"""Column expressions used by the operators: exact arithmetic, rule flags, key hashes."""
