"""CLI entry point. Run with ``python -m filingmart`` or pass this file to spark-submit."""

import sys

from filingmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
