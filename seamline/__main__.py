"""CLI entry point for ``python -m seamline`` and ``spark-submit``."""

import sys

from seamline.cli import main

if __name__ == "__main__":
    sys.exit(main())
