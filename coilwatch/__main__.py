"""Entry point for ``python -m coilwatch`` and ``spark-submit``."""

import sys

from coilwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
