"""Entry point for ``python -m snaplake``."""

from snaplake.cli import main

main()
