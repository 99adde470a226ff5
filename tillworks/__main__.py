"""Entry point for `python -m tillworks`."""

from tillworks.cli import main

raise SystemExit(main())
