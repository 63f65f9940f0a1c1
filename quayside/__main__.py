"""Entry point for ``python -m quayside``."""

from quayside.cli import main

raise SystemExit(main())
