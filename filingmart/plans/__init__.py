"""The jobs that build and maintain the warehouse."""
