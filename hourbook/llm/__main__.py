"""`python -m hourbook.llm`: the command line for the corpus jobs."""

from hourbook.cli import main

if __name__ == "__main__":
    main(packages=["hourbook.llm"])
