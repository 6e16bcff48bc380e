"""Entry point for ``python -m postlens.streaming``."""

from postlens.cli import stream_main

if __name__ == "__main__":
    stream_main()
