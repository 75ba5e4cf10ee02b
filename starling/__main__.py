"""``python -m starling``: see :mod:`starling.cli`."""

import sys

from starling.cli import main

sys.exit(main())
