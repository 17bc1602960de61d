"""Reading packed and wide feature tables, and writing label partitions."""
