"""``python -m textyard``: run a job from the command line."""

import sys

from textyard.cli import main

sys.exit(main())
