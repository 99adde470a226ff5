"""A retail data warehouse on Spark that builds order, inventory, ledger and report tables from feeds."""

from tillworks.session import build_session
from tillworks.settings import Settings
from tillworks.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "build_session"]
