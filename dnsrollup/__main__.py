"""CLI entry point for ``python -m dnsrollup`` and ``spark-submit``."""

from dnsrollup.cli import main

if __name__ == "__main__":
    main()
