"""Models trained on the fact tables."""
