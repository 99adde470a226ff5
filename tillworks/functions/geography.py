"""Country code, currency and sales tax lookups."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    length,
    lit,
    lower,
    try_element_at,
    upper,
    when,
)

from tillworks.functions.money import TAX_RATE_TYPE, zero_if_null
from tillworks.settings import COUNTRIES, Country

BASE_CURRENCY = "USD"

# Alternative country names found in customer data.
COUNTRY_ALIASES = {
    "US": ("USA", "America"),
    "GB": ("UK", "Britain", "England"),
    "IE": ("Eire",),
    "DE": ("Deutschland",),
}

# Sales tax rates by customer country, and the product categories that some countries zero-rate.
TAX_RATES = {
    "GB": Decimal("0.20"),
    "IE": Decimal("0.23"),
    "DE": Decimal("0.19"),
    "FR": Decimal("0.20"),
    "CA": Decimal("0.05"),
}
ZERO_RATED_CATEGORIES = (12, 19)
ZERO_RATING_COUNTRIES = ("GB", "IE")


def lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def country_by_name(text: Column, countries: Sequence[Country] = COUNTRIES) -> Column:
    """Map an official name or code (case-insensitive) to a country code; keep unmatched text as is."""
    pairs = (
        (label, c.code)
        for c in reversed(countries)
        for label in (c.code, c.name)
        if label
    )
    return coalesce(
        lookup(lower(text), {label.lower(): code for label, code in pairs}), text
    )


def normalize_country(text: Column) -> Column:
    """Map a name or alias to a country code; other two-character values count as codes, the rest are null."""
    codes_by_name = {
        alias.upper(): code
        for code, name, *_ in COUNTRIES
        for alias in (name, *COUNTRY_ALIASES.get(code, ()))
    }
    upper_text = upper(text)
    return coalesce(
        lookup(upper_text, codes_by_name), when(length(text) == 2, upper_text)
    )


def home_currency(country: Column, countries: Sequence[Country] = COUNTRIES) -> Column:
    """Return the currency for a country's customers and suppliers, defaulting to `BASE_CURRENCY`."""
    currencies = {c.code: c.currency for c in reversed(countries)}
    return coalesce(lookup(country, currencies), lit(BASE_CURRENCY))


def region_of(country: Column, countries: Sequence[Country]) -> Column:
    """Return the country's region, or null if it has none."""
    regions = {c.code: c.region for c in reversed(countries)}
    return lookup(country, regions).cast("string")


def base_tax_rate(country: Column) -> Column:
    """Return the country's standard sales tax rate as a fraction, or 0 if none is charged."""
    return zero_if_null(lookup(country, TAX_RATES)).cast(TAX_RATE_TYPE)


def tax_rate(country: Column, category: Column) -> Column:
    """Return the sales tax rate for a product category in a country."""
    is_zero_rated = country.isin(*ZERO_RATING_COUNTRIES) & category.isin(
        *ZERO_RATED_CATEGORIES
    )
    return when(is_zero_rated, 0).otherwise(base_tax_rate(country)).cast(TAX_RATE_TYPE)
