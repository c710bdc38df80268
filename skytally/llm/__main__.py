"""Entry point for `python -m skytally.llm`."""

from skytally.llm.cli import main

if __name__ == "__main__":
    main()
