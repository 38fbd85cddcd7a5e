"""Column expressions: finite-value guards, portable hashes, step and pipeline text."""
