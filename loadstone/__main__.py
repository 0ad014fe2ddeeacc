"""Entry point for ``python -m loadstone`` and ``spark-submit``."""

import sys

from loadstone.cli import main

if __name__ == "__main__":
    sys.exit(main())
