import sys

from playmart.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
