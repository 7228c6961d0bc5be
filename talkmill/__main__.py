"""CLI entry point. Run ``python -m talkmill`` or pass this file to ``spark-submit``."""

from talkmill.cli import main

if __name__ == "__main__":
    main()
