"""Column-level helpers: safe casts, hashes and ratios built from Spark functions."""
