"""Column functions: packing, two-valued conditions, vectors and encryption."""
