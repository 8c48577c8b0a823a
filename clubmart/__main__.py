"""CLI entry point for ``python -m clubmart`` and ``spark-submit``."""

import sys

from clubmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
