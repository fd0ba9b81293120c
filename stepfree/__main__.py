"""Entry point for ``python -m stepfree`` and for ``spark-submit``."""

import sys

from stepfree.cli import main

if __name__ == "__main__":
    sys.exit(main())
