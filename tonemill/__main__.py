"""CLI entry point for `python -m tonemill` and spark-submit."""

import sys

from tonemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
