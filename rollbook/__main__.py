"""``python -m rollbook``: see :mod:`rollbook.cli`."""

import sys

from rollbook.cli import main

sys.exit(main())
