"""``python -m trxlens``: see :mod:`trxlens.cli`."""

import sys

from trxlens.cli import main

sys.exit(main())
