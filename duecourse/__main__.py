"""Command-line entry point."""

import sys

from duecourse.cli import main

sys.exit(main())
