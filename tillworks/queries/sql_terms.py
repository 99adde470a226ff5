"""Building blocks of the DuckDB SQL that restates the queries.

DuckDB divides decimals in floating point and multiplies short ones in 64 bits, so exact money
arithmetic has to be spelled out.
"""

AS_OF_DATE = "DATE '2021-06-30'"
REPORTABLE_STATUS_FILTER = "NOT IN ('CANCELLED', 'NEW')"
LINE_GROSS = "(unit_price::DECIMAL(38,4) * qty)"


def trim_to_null(text: str) -> str:
    """Trimmed of spaces, with empty text as null."""
    return f"nullif(trim({text}, ' '), '')"


def _cast_if_matches(text: str, shape: str, data_type: str) -> str:
    value = trim_to_null(text)
    return f"IF(regexp_full_match({value}, '{shape}'), try_cast({value} AS {data_type}), NULL)"


def number(text: str, data_type: str = "DECIMAL(18,4)") -> str:
    """A plain number rounded to the type."""
    return _cast_if_matches(text, r"[+-]?[0-9]+(\.[0-9]+)?", data_type)


def parse_integer(text: str, data_type: str = "BIGINT") -> str:
    """A number without a point."""
    return _cast_if_matches(text, "[+-]?[0-9]+", data_type)


def day(text: str) -> str:
    """A yyyy-MM-dd day."""
    return _cast_if_matches(text, r"\d{4}-\d\d-\d\d", "DATE")


def parse_timestamp(text: str) -> str:
    """A day with an optional time."""
    return _cast_if_matches(
        text, r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", "TIMESTAMP"
    )


def round_money(amount: str) -> str:
    """Rounded to four places."""
    return f"round(({amount})::DECIMAL(38,14), 4)::DECIMAL(18,4)"


def total(amount: str) -> str:
    """The sum as money, 0 with nothing to sum."""
    return round_money(f"coalesce(sum({amount}), 0)")


def times(amount: str, factor: str) -> str:
    """The exact product of money and a decimal factor."""
    return f"(({amount})::DECIMAL(38,4) * ({factor}))"


def divide_rounded(dividend: str, divisor: str, places: int = 4) -> str:
    """The exact quotient, rounded half away from zero; null for a zero divisor."""
    top, bottom = (
        f"(({x})::DECIMAL(38,8) * 100000000)::HUGEINT" for x in (dividend, divisor)
    )
    size = f"(2 * abs({top}) * {10**places} + abs({bottom})) // (2 * abs(nullif({bottom}, 0)))"
    unit = f"{10**-places:.{places}f}"
    return f"((sign({top}) * sign({bottom}) * ({size}))::DECIMAL(27,0) * {unit})"


def lookup_latest_quote(
    source: str, target: str, on: str, value: str = "fx.rate"
) -> str:
    """A value of the last stored rate for the pair on or before the day."""
    return f"""(
        SELECT arg_max_null({value}, fx.rate_date) FROM fx_rates fx
        WHERE fx.from_currency = {source} AND fx.to_currency = {target} AND fx.rate_date <= {on})"""


def lookup_fx_rate(source: str, target: str, on: str, places: int = 8) -> str:
    """The rate in force, or null if it is missing."""
    inverse = lookup_latest_quote(
        target, source, on, divide_rounded("1", "fx.rate", places)
    )
    direct = lookup_latest_quote(source, target, on)
    return (
        f"(CASE WHEN {source} = {target} THEN 1 ELSE coalesce({direct}, {inverse}) END)"
    )


def convert(amount: str, source: str, target: str, on: str, places: int = 8) -> str:
    """The amount at the rate in force, rounded."""
    return round_money(
        times(amount, f"coalesce({lookup_fx_rate(source, target, on, places)}, 1)")
    )


def home_currency(country: str) -> str:
    """The currency of a country."""
    return f"""CASE WHEN {country} = 'GB' THEN 'GBP' WHEN {country} IN ('IE', 'DE', 'FR') THEN 'EUR'
        WHEN {country} = 'CA' THEN 'CAD' ELSE 'USD' END"""


def tax_rate(country: str, category: str = "NULL") -> str:
    """The sales tax for a country and category."""
    return f"""(CASE WHEN {country} IN ('GB', 'IE') AND {category} IN (12, 19) THEN 0
        WHEN {country} IN ('GB', 'FR') THEN 0.20 WHEN {country} = 'IE' THEN 0.23
        WHEN {country} = 'DE' THEN 0.19 WHEN {country} = 'CA' THEN 0.05
        ELSE 0 END)::DECIMAL(6,4)"""


def lookup_list_price(product: str, currency: str, on: str) -> str:
    """The product's price on the lists in force."""
    return f"""(
        SELECT first(entry.unit_price ORDER BY entry.effective_from DESC, entry.unit_price)
        FROM (SELECT product_id AS listed_id, unnest(prices) AS entry FROM products)
        WHERE listed_id = {product} AND entry.currency_code = {currency} AND entry.is_active
          AND entry.unit_price IS NOT NULL AND entry.effective_from <= {on}
          AND (entry.effective_to IS NULL OR entry.effective_to >= {on}))"""


def tier(points: str) -> str:
    """The loyalty tier for lifetime points."""
    return f"""CASE WHEN {points} >= 50000 THEN 'PLATINUM' WHEN {points} >= 10000 THEN 'GOLD'
        WHEN {points} >= 2500 THEN 'SILVER' ELSE 'BRONZE' END"""


def doc_number(prefix: str, issued: str, counter: str) -> str:
    """A document number."""
    return f"printf('%s-%04d-%06d', {prefix}, year({issued}), {counter})"


def feed(name: str) -> str:
    """The raw rows of a staged feed."""
    return f"""(SELECT row_id, loaded_utc, unnest(staged.{name})
        FROM staged_rows staged WHERE feed = '{name}')"""


def items(action: str) -> str:
    """The items of an action's requests, with their raw fields `f1` to `f3`."""
    return f"""(
        SELECT * EXCLUDE (pieces, item), string_split(item, ':')[1] AS f1,
               string_split(item, ':')[2] AS f2, string_split(item, ':')[3] AS f3
        FROM (SELECT *, unnest(pieces) AS item, generate_subscripts(pieces, 1)::INT AS item_no
              FROM (SELECT *, [x FOR x IN string_split(line_spec, ',') IF trim(x, ' ') <> ''] pieces
                    FROM work_requests WHERE action = '{action}')))"""


def override_tables(query: str, **tables: str) -> str:
    """The query with other relations standing in for the named tables."""
    stand_ins = ", ".join(
        f"{name} AS (FROM {relation})" for name, relation in tables.items()
    )
    return f"(WITH {stand_ins} SELECT * FROM ({query}))"


def build_control_totals_query(label: str, **outputs: tuple[str, str | None]) -> str:
    """A row count and the sum of one column for each relation."""
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS {label}, count(*) AS row_count,
            {total(column) if column else "NULL::DECIMAL(18,4)"} AS control_total FROM {relation}"""
        for name, (relation, column) in outputs.items()
    )
