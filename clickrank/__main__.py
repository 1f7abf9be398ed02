"""CLI entry point. Run with ``python -m clickrank`` or pass this file to ``spark-submit``."""

import sys

from clickrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
