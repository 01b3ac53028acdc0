"""``python -m ledgerscore``: see :mod:`ledgerscore.plans.cli`."""

import sys

from ledgerscore.plans.cli import main

sys.exit(main())
