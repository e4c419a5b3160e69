"""Entry point for `python -m casebook <command>`; can also be passed to `spark-submit`."""

from casebook.cli import main

if __name__ == "__main__":
    main()
