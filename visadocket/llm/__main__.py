"""Entry point for the corpus CLI. Run it with ``python -m visadocket.llm`` or ``spark-submit``."""

from visadocket.llm.cli import main

if __name__ == "__main__":
    main()
