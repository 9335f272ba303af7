"""Column functions for labels."""
