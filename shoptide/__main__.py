"""Entry point for ``python -m shoptide`` and spark-submit."""

from shoptide.cli import main

main()
