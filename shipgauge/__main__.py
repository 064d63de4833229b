"""CLI entry point for ``python -m shipgauge`` and ``spark-submit``."""

import sys

from shipgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
