"""Run a job with `python -m skytally` or `spark-submit skytally/__main__.py`."""

from skytally.cli import main

if __name__ == "__main__":
    main()
