"""Entry point for ``python -m tablelearn`` and spark-submit."""

from tablelearn.cli import main

if __name__ == "__main__":
    main()
