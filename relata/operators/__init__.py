"""Table operators: ordering, integrity checks and bulk changes."""
