"""CLI entry point. Run ``python -m visadocket`` or pass this file to ``spark-submit``."""

from visadocket.cli import main

if __name__ == "__main__":
    main()
