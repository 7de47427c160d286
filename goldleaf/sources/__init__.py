"""Reading landing files and source tables, and writing the layered tables."""
