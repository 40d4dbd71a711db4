"""Analytical reports on insurers, balance sheets, solvency and motor insurance."""
