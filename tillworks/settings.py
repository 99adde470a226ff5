"""Business parameters that can be configured per deployment."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

# General ledger accounts used by the daily journal entries.
RECEIVABLES = "1200"
INVENTORY = "1300"
TAX_PAYABLE = "2200"
REVENUE = "4000"
COST_OF_GOODS = "5000"
SUSPENSE = "9999"
ACCOUNTS = (RECEIVABLES, INVENTORY, TAX_PAYABLE, REVENUE, COST_OF_GOODS, SUSPENSE)


class Country(NamedTuple):
    code: str
    name: str | None
    region: str | None
    currency: str | None


# Default trading countries, used when the warehouse has no country table.
COUNTRIES = (
    Country("US", "United States", None, "USD"),
    Country("GB", "United Kingdom", None, "GBP"),
    Country("IE", "Ireland", None, "EUR"),
    Country("DE", "Germany", None, "EUR"),
    Country("FR", "France", None, "EUR"),
    Country("CA", "Canada", None, "CAD"),
)


def _default_processor_fees() -> dict[str, Decimal]:
    return {"CARD": Decimal("0.029"), "PAYPAL": Decimal("0.034")}


@dataclass(frozen=True)
class Settings:
    """Defaults, thresholds, fees, and the accounts that submitted journal entries may use.

    Payment methods with no configured fee are settled free of charge. If multiple countries match,
    the first takes precedence.
    """

    default_warehouse_id: int | None = 1
    points_rate: Decimal = Decimal(1)
    default_reorder_point: int = 10
    default_reorder_qty: int = 50
    count_alert_threshold: int = 25
    recon_tolerance: Decimal = Decimal("0.01")
    settlement_fees: Mapping[str, Decimal] = field(
        default_factory=_default_processor_fees
    )
    accounts: tuple[str, ...] = ACCOUNTS
    countries: tuple[Country, ...] = COUNTRIES


DEFAULT_SETTINGS = Settings()
