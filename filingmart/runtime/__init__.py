"""Runtime utilities for all jobs: session setup, shared storage and concurrent Spark actions."""
