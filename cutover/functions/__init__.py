"""Column-level rules: fills, text clean-up and name resolution."""
