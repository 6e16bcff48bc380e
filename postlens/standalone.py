"""Entry point for ``python -m postlens.standalone``."""

from postlens.cli import standalone_main

if __name__ == "__main__":
    standalone_main()
