"""Column-level helpers shared by the operators (site codes, text tokens, slots)."""
