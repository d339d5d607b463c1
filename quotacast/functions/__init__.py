"""Column-level helpers for amounts, months, CSV fields and batched array functions."""
