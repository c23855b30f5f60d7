"""``python -m labelwise``: see ``labelwise.cli``."""

import sys

from labelwise.cli import main

sys.exit(main())
