"""CLI entry point; this file can also be passed to ``spark-submit``."""

from delaylens.cli import main

if __name__ == "__main__":
    main()
