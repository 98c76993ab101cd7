"""Reading input tables and landed files, and writing layer tables."""
