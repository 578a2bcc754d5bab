"""CLI entry point for ``python -m studytrail`` and ``spark-submit``."""

import sys

from studytrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
