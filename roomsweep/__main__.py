"""Entry point for ``python -m roomsweep`` and for spark-submit."""

from roomsweep.cli import main

if __name__ == "__main__":
    main()
