"""Readers and writers: stored tables, response pages, the statistics service, files and databases."""
