"""Run a corpus job with ``python -m tallyhouse.llm COMMAND ...``, or by passing this file to ``spark-submit``."""

import sys

from tallyhouse.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
