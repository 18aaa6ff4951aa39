"""Entry point for ``python -m fourmill`` and for spark-submit."""

import sys

from fourmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
