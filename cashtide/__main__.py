"""CLI entry point for ``python -m cashtide`` and ``spark-submit``."""

from cashtide.cli import main

if __name__ == "__main__":
    main()
