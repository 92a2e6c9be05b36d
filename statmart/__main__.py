"""CLI entry point for ``python -m statmart`` and ``spark-submit``."""

import sys

from statmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
