"""Entry point for ``python -m dinwatch`` and ``spark-submit``."""

from dinwatch.cli import main

if __name__ == "__main__":
    main()
