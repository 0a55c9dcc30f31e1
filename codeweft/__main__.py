"""Entry point for ``python -m codeweft`` and ``spark-submit``."""

import sys

from codeweft.cli import main

if __name__ == "__main__":
    sys.exit(main())
