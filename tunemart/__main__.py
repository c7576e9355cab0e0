"""Entry point for ``python -m tunemart`` and ``spark-submit``."""

import sys

from tunemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
