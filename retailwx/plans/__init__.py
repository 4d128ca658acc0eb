"""End-to-end batch flows built from the operators."""
