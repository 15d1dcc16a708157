"""I/O for reading source tables, publishing results and storing intermediate data."""
