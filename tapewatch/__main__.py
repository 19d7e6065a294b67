"""Entry point for ``python -m tapewatch`` and for ``spark-submit``."""

from tapewatch.cli import main

if __name__ == "__main__":
    main()
