"""Entry point for ``python -m tablemill`` and ``spark-submit``."""

from tablemill.cli import main

main()
