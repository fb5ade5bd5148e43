"""CLI entry point for ``python -m hoplake`` and ``spark-submit``."""

import sys

from hoplake.cli import main

if __name__ == "__main__":
    sys.exit(main())
