"""Column expressions that parse untrusted strings into typed values without failing on malformed input."""
