"""Entry point for ``python -m logtide`` and ``spark-submit``."""

import sys

from logtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
