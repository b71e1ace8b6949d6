"""Entry point for `python -m courtsight` and `spark-submit`."""

from courtsight.cli import main

if __name__ == "__main__":
    main()
