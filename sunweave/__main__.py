"""Entry point for ``python -m sunweave`` and ``spark-submit``."""

import sys

from sunweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
