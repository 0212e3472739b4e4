"""Column-level functions: tokenizers, slices, time columns, profile rules."""
