"""Entry point for `python -m radiolog` and for `spark-submit`."""

import sys

from radiolog.cli import main

if __name__ == "__main__":
    sys.exit(main())
