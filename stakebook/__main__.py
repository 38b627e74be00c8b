import sys

from stakebook.cli import main

sys.exit(main())
