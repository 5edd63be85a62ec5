"""Run a job with ``python -m tallyfold`` or by passing this file to ``spark-submit``."""

from tallyfold.cli import main

if __name__ == "__main__":
    main()
