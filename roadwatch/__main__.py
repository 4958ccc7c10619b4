"""Entry point for ``python -m roadwatch`` and for spark-submit."""

from roadwatch.cli import main

if __name__ == "__main__":
    main()
