"""CLI entry point for `python -m invoice_chaser` and spark-submit."""

from invoice_chaser.cli import main

if __name__ == "__main__":
    main()
