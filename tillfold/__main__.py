"""Entry point for ``python -m tillfold`` and for ``spark-submit``."""

from tillfold.cli import main

main()
