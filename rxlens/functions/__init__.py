"""Column expressions: text parsing, missing-value tests, check digits, fingerprints, and a pandas UDF."""
