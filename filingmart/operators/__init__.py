"""Generic DataFrame operators with no insurance domain logic."""
