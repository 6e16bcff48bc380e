"""Entry point for ``python -m postlens.queries``."""

from postlens.cli import query_main

if __name__ == "__main__":
    query_main()
