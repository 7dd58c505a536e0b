"""CLI entry point for ``python -m feeledger``."""

from feeledger.cli import main

main()
