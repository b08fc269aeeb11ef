"""Entry point for ``python -m lanewright`` and ``spark-submit``."""

from lanewright.cli import main

main()
