"""Definitions of the source feeds and their target tables."""
