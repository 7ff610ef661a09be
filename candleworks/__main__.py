"""Entry point for ``python -m candleworks`` and ``spark-submit``."""

import sys

from candleworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
