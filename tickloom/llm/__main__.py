import sys

from tickloom.llm.cli import main

sys.exit(main())
