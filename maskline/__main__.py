"""Entry point for `python -m maskline` and `spark-submit`."""

from maskline.cli import main

if __name__ == "__main__":
    main()
