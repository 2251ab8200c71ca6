"""Entry point for `python -m loglantern` and for `spark-submit`."""

from loglantern.cli import main

if __name__ == "__main__":
    main()
