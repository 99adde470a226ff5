"""Small test tables of edge cases: nulls, ties, malformed text, orphaned keys and stock contention.

All names, addresses and corrupted values are synthetic.
"""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import make_staged_row
from tillworks.sources.master_files import ENTITY_FILE_SCHEMAS

BIG = 2**40

CURRENCIES = ["USD", "USD", "USD", "EUR", "EUR", "GBP", "CAD", "SEK", "usd"]
COUNTRIES = ["US", "GB", "IE", "DE", "FR", "CA", "NL", "gb", None]
ORDER_STATUSES = ["NEW"] * 5 + ["CONFIRMED"] * 3 + ["COMPLETED", "SHIPPED", "PAID"] * 2
ORDER_STATUSES += ["ONHOLD", "PICKING", "CANCELLED", "lost"]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "two",
    "1e3",
    "1,000",
    ".5",
    "5.",
    "\t3",
    "3\n",
    "٣",
    "9" * 25,
]
BAD_DATES = [
    None,
    "",
    "soon",
    "2021-02-30",
    "2021-6-1",
    "30/06/2021",
    "2021-06-01T00:00:00",
]
DAYS = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 2, 29), date(2020, 6, 29)]
DAYS += [date(2020, 6, 30), date(2020, 7, 1)] + [
    date(2021, 6, day) for day in range(25, 31)
]


class _TableGenerator(random.Random):
    """Random row generator for all input tables, driven by a single seed."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.customer_ids = [*range(1, 40), BIG]
        self.product_ids = [*range(1, 10), BIG]
        self.order_ids = [*range(1, 90), BIG]
        self.lines_of = {}

    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.9 else self.choice(edge_cases)

    def amount(self, upper_bound=60):
        value = Decimal(self.randrange(upper_bound * 10_000)).scaleb(-4)
        return self.mostly(value, Decimal(0), -value, Decimal("0.0050"))

    def moment(self):
        midnight = datetime.fromisoformat(self.choice(DAYS).isoformat())
        return midnight + timedelta(seconds=self.one(0, 7200, 43_200, 86_399))

    def padded(self, text):
        return self.mostly(text, f" {text}  ", f"{text} ")

    def dirty(self, text):
        return self.mostly(self.padded(text), None, "", "  ", text.lower(), f"\t{text}")

    def number_text(self, value):
        return self.mostly(self.padded(str(value)), f"+{value}", *BAD_NUMBERS)

    def day_text(self):
        return self.mostly(self.padded(self.choice(DAYS).isoformat()), *BAD_DATES)

    def time_text(self):
        timestamp = self.moment().isoformat(self.one(" ", "T"))
        return self.mostly(
            timestamp, "2021-06-30", "2021-06-30 24:00:00", f"{timestamp}Z", None
        )

    def product(self):
        return self.mostly(self.one(1, 1, 1, *self.product_ids), 404)

    def customer(self, customer_id):
        make_address = lambda: {
            "address_id": self.mostly(self.randrange(500), None),
            "address_type": self.one("SHIP", "SHIP", "BILL", None),
            "is_default": self.one(True, False, None),
        }
        loyalty_account = {
            "loyalty_account_id": self.mostly(customer_id + 7, None),
            "tier": self.one("BRONZE", "SILVER", "GOLD", "gold", None),
            "points_balance": self.one(0, 10, None),
            "lifetime_points": self.one(0, 2499, 2500, 9990, 50_000, None),
        }
        status = self.one(*["ACTIVE"] * 8, "MERGED", "MERGED", "BLOCKED")
        return {
            "customer_id": customer_id,
            "customer_no": f"C{customer_id}",
            "first_name": self.one("Ada", "", None),
            "last_name": self.dirty(f"Ørn{self.randrange(12)}"),
            "email": self.dirty(f"É{self.randrange(22)}@shop.invalid"),
            "phone": self.one(None, "", "555"),
            "country_code": self.choice(COUNTRIES),
            "status": "ACTIVE" if customer_id < 9 else status,
            "merged_into_id": self.mostly(
                self.choice(self.customer_ids), None, 404, customer_id
            ),
            "addresses": self.mostly(
                [make_address() for _ in range(self.randrange(4))], None, [None]
            ),
            "loyalty": self.one(loyalty_account, loyalty_account, None),
        }

    def product_row(self, product_id):
        make_price = lambda: {
            "currency_code": self.choice(CURRENCIES),
            "effective_from": self.mostly(self.choice(DAYS[:4]), None),
            "effective_to": self.one(None, self.choice(DAYS)),
            "is_active": self.mostly(True, False, None),
            "unit_price": self.mostly(self.amount(), None),
        }
        category_id = self.one(1, 2, 12, 19, None)
        supplier_id = self.one(1, 1, 2, 3, None)
        return {
            "product_id": product_id,
            "sku": f"S{product_id}",
            "product_name": self.one("Mug", ' "Big", \\ mug\r\n青 ', "#1", ""),
            "category_id": category_id,
            "category_name": self.mostly(f"Cat{category_id}", None, "Cat1"),
            "supplier_id": supplier_id,
            "supplier_name": self.mostly(f"Sup{supplier_id}", None),
            "supplier_country": self.choice(COUNTRIES),
            "lead_time_days": self.one(3, 10, None),
            "supplier_active": supplier_id == 1 or self.one(True, False, None),
            "unit_cost": self.one(self.amount(), self.amount(), None),
            "list_price": self.one(*[self.amount()] * 4, None),
            "weight_g": self.one(10, 9000, 9001, None),
            "status": "DISCONTINUED" if product_id == 9 else "ACTIVE",
            "prices": self.mostly(
                [make_price() for _ in range(self.randrange(5))], None, [None]
            ),
        }

    def rates(self):
        pairs = [
            ("USD", "EUR"),
            ("EUR", "USD"),
            ("USD", "GBP"),
            ("CAD", "USD"),
            ("USD", "USD"),
        ]
        for from_currency, to_currency in pairs:
            for rate_date in self.sample(
                [*DAYS, date(1970, 1, 1), date(2070, 1, 1)], 4
            ):
                rate = Decimal(self.randrange(5 * 10**7, 2 * 10**8)).scaleb(-8)
                yield {
                    "from_currency": from_currency,
                    "to_currency": to_currency,
                    "rate_date": rate_date,
                    "rate": self.one(rate, rate, rate, Decimal(0)),
                }

    def promotion(self, promotion_id):
        return {
            "promotion_id": promotion_id,
            "promo_code": f"P{promotion_id}",
            "promo_type": self.one("PCT", "PCT", "PCT", "AMOUNT", "FREESHIP"),
            "discount_pct": self.mostly(Decimal("12.345"), None, Decimal(150)),
            "discount_amt": self.mostly(Decimal(25), None),
            "min_spend": self.one(None, Decimal(60), Decimal(150)),
            "category_id": self.one(None, None, 1, 12),
            "effective_from": self.one(DAYS[0], DAYS[0], DAYS[3]),
            "effective_to": self.one(None, None, DAYS[-2]),
            "max_redemptions": self.one(None, 2, 5, 8),
            "times_redeemed": self.one(0, 2),
            "is_active": self.mostly(True, False),
        }

    def stock(self):
        for warehouse_id in (1, 2, 3):
            for product_id in {1, *self.sample([*self.product_ids, 404], 8)}:
                yield {
                    "warehouse_id": warehouse_id,
                    "product_id": product_id,
                    "warehouse_active": warehouse_id != 3,
                    "qty_on_hand": self.randrange(-3, 40),
                    "qty_allocated": self.randrange(-1, 12),
                    "qty_on_order": self.randrange(4),
                    "reorder_point": self.one(None, 0, 25),
                    "reorder_qty": self.one(None, 0, 6),
                }

    def order(self, order_id):
        total_columns = ("subtotal", "tax_total", "grand_total")
        return {
            "order_id": order_id,
            "order_no": f"O{order_id % 88}",
            "customer_id": self.mostly(
                self.one(1, self.choice(self.customer_ids)), 404
            ),
            "status": self.choice(ORDER_STATUSES),
            "currency_code": self.choice(CURRENCIES),
            "promotion_id": self.one(None, 1, 404),
            "warehouse_id": self.mostly(self.one(1, 1, 2), None, 9),
            **{name: self.amount(200) for name in total_columns},
            **{
                name: self.one(Decimal(0), self.amount(20))
                for name in ("discount_total", "shipping_total", "paid_amount")
            },
            **{
                name: self.moment()
                for name in ("order_date", "created_utc", "modified_utc")
            },
        }

    def line(self, line_id):
        order_id = self.mostly(self.choice(self.order_ids), 1, 404)
        qty = self.randrange(1, 7)
        self.lines_of.setdefault(order_id, []).append(line_id)
        return {
            "order_line_id": line_id,
            "order_id": order_id,
            "line_no": self.randrange(1, 9),
            "product_id": self.product(),
            "qty": self.mostly(qty, 0, -2),
            "unit_price": self.amount(),
            "line_discount": self.one(Decimal(0), self.amount(3)),
            "tax_rate": self.one(Decimal(0), Decimal("0.05"), Decimal("0.23")),
            "line_tax": self.amount(),
            "line_total": self.amount(),
            "qty_shipped": self.one(0, 1, qty, qty, qty + 1),
            "qty_returned": self.one(0, 0, 1),
        }

    def payment(self):
        processed_at = self.moment()
        refund = {
            "payment_method": "STORECREDIT",
            "status": "REFUNDED",
            "amount": -self.amount(),
        }
        return {
            "order_id": self.mostly(self.choice(self.order_ids), 404),
            "payment_method": self.one("CARD", "PAYPAL", "GIFTCARD", "card"),
            "amount": self.amount(200),
            "currency_code": self.choice(CURRENCIES),
            "status": self.one("CAPTURED", "CAPTURED", "REFUNDED", "FAILED", "gone"),
            "processed_utc": processed_at,
            "loaded_utc": self.mostly(
                processed_at + timedelta(hours=self.one(0, 24, 26, 90)), None
            ),
        } | self.one({}, {}, refund)

    def movement(self):
        movement_types = [
            "RECEIPT",
            "SHIP",
            "RETURN",
            "ADJUST",
            "TRANSFER_IN",
            "TRANSFER_OUT",
            "ship",
        ]
        return {
            "warehouse_id": self.one(1, 2, 9),
            "product_id": self.product(),
            "movement_type": self.choice(movement_types),
            "qty": self.randrange(-5, 9),
            "unit_cost": self.one(None, self.amount()),
            "created_utc": self.moment(),
        }

    def feed_order(self, ref_number):
        make_header = lambda: {
            "customer_no": self.padded(
                self.mostly(f"C{self.randrange(1, 12)}", "N1", "N2", "")
            ),
            "order_date_text": self.day_text(),
            "promo_code": self.one(None, self.dirty(f"P{self.randrange(9)}")),
            "currency_code": self.dirty(self.choice(CURRENCIES)),
            "source_system": self.one("web", "till", None),
            "loaded_utc": self.moment(),
        }
        shared_header = make_header()
        for _ in range(self.randrange(1, 5)):
            yield self.one(shared_header, shared_header, make_header()) | {
                "external_order_ref": self.dirty(f"R{ref_number}"),
                "sku": self.padded(
                    self.mostly(f"S{self.randrange(1, 9)}", "S9", "T1", "T2")
                ),
                "qty": self.mostly(
                    str(self.randrange(1, 12)), "2.5", "0.4", " 03 ", "-1", "x"
                ),
                "unit_price_text": self.one(
                    None, self.number_text(f"{self.amount()}5")
                ),
            }

    def staged_row(self):
        make_id = lambda prefix, count: self.dirty(f"{prefix}{self.randrange(count)}")
        make_region = lambda: self.dirty(
            self.one("NR", "northern reaches", "ÉAST  o'vale")
        )
        make_number = lambda: self.number_text(self.one(250, 7, -3, "19.5"))
        order_id = make_id("O", 14)
        customer_id = make_id("K", 6)
        fields_by_feed = {
            "customer": {
                "customer_no": self.dirty(
                    self.one("C1", "C2", "C30", "N1", "N2", "N3", "N4")
                ),
                "first_name": self.dirty("Ada"),
                "last_name": self.one(None, self.dirty("Žák")),
                "email": self.dirty(self.one("A@shop.invalid", "B@shop.invalid")),
                "phone": self.one(None, "555", " 777"),
                "country": self.dirty(
                    self.one("UK", "Eire", "USA", "France", "nl", "Peru", "DE")
                ),
            },
            "product": {
                "sku": self.dirty(
                    self.one("S1", "S2", "S9", *(f"T{n}" for n in range(9)))
                ),
                "product_name": self.one(None, self.dirty("Jug"), "Urn"),
                "category_name": self.one(
                    None, self.dirty(self.one("Cat1", "Cat12", "Hats"))
                ),
                "supplier_name": self.one(
                    None, self.dirty(self.one("Sup1", "Sup2", "Éco"))
                ),
                "unit_cost": self.number_text(self.amount()),
                "list_price": self.one(None, self.number_text(self.amount())),
            },
            "fx": {
                "from_currency": self.dirty(self.one("USD", "EUR", "SEK")),
                "to_currency": self.dirty(self.one("USD", "EUR")),
                "rate_date": self.one("2020-01-01", self.day_text()),
                "rate": self.number_text(
                    self.one("1.123456785", "0.9", "0", "-2", "0.125")
                ),
            },
            "shop": {
                "shop_id": make_id("H", 3),
                "shop_name": " Den ",
                "region": make_region(),
            },
            "shop_customer": {
                "customer_id": customer_id,
                "full_name": self.dirty("Ada"),
                "email": self.dirty("A@shop.invalid"),
                "home_region": make_region(),
                "favored_discipline": self.dirty("HERB lore"),
            },
            "shop_membership": {
                "membership_id": self.one(None, "M1", "M2"),
                "customer_id": customer_id,
                "guild_id": make_id("G", 50),
                "tier": self.dirty("Adept"),
                "valid_from": self.one(None, "2020-01-01", self.day_text()),
                "valid_to": self.one(None, "2999-12-31", self.day_text()),
            },
            "shop_order": {
                "order_id": order_id,
                "customer_id": customer_id,
                "shop_id": make_id("H", 4),
                "ordered_at": self.time_text(),
                "status": self.dirty(self.one("Done", "Cancelled", "CANCELED")),
                "channel": self.dirty("Owl"),
                "discount_copper": make_number(),
            },
            "shop_item": {
                "order_item_id": make_id("I", 20),
                "order_id": order_id,
                "potion_sku": make_id("X", 2),
                "quantity": make_number(),
                "unit_price_copper": make_number(),
            },
            "shop_payment": {
                "payment_id": make_id("Y", 20),
                "order_id": order_id,
                "amount_copper": make_number(),
                "status": self.dirty(self.one("Success", "failed")),
                "paid_at": self.time_text(),
            },
            "setting": {
                "param_key": self.dirty(
                    self.one(
                        "reorder.default.qty", "recon.tolerance", "settlement.fee.CARD"
                    )
                ),
                "param_value": self.one(None, "0", "0.5", " 12"),
            },
        }
        feed = self.choice(list(fields_by_feed))
        row = make_staged_row(feed, loaded_utc=self.moment(), **fields_by_feed[feed])
        return row if self.random() < 0.97 else row | {feed: None}

    def spec(self, make_item):
        items = [
            self.mostly(make_item(), " ", "x", "1", f"{make_item()}:9")
            for _ in range(self.one(1, 1, 2, 3))
        ]
        return self.mostly(",".join(items), None, "", " , ")

    def request(self, request_id, request_ids_by_action):
        order_id = self.mostly(
            self.one(*self.order_ids, *range(BIG + 1, BIG + 9)), None, 404, 2
        )
        line_ids = self.lines_of.get(order_id, [0])
        pick_target_id = lambda action: self.mostly(
            self.choice(request_ids_by_action[action][-12:]), None, request_id + 3
        )
        amount = self.amount()
        fields_by_action = {
            "CREATE_ORDER": {
                "customer_id": self.mostly(self.choice(self.customer_ids), None)
            },
            "ADD_LINE": {"override_price": self.one(None, self.amount())},
            "APPLY_PROMO": {"promo_code": self.dirty(f"P{self.randrange(9)}")},
            "CONFIRM": {"allow_backorder": self.one(True, False, None)},
            "PAY": {
                "amount": self.mostly(self.amount(400), None),
                "payment_method": self.mostly("CARD", None),
            },
            "SHIP": {},
            "CANCEL": {},
            "RETURN": {
                "restock": self.one(True, False, None),
                "line_spec": self.spec(
                    lambda: f"{self.choice(line_ids)}: {self.one(1, 1, 2, 4, 0)}"
                ),
            },
            "TRANSFER": {"to_warehouse_id": self.one(1, 2, 3, 9, None)},
            "COUNT": {"qty": self.mostly(self.randrange(45), None)},
            "CREATE_PO": {
                "supplier_id": self.one(1, 1, 1, 2, 3, None),
                "line_spec": self.spec(
                    lambda: f"{self.product()}:{self.one(3, 6, 0)}:{self.one('', '', amount)}"
                ),
            },
            "RECEIVE_PO": {
                "target_request_id": pick_target_id("CREATE_PO"),
                "line_spec": self.spec(
                    lambda: f"{self.one(1, 1, 2)}:{self.one(1, 2, 4, -1)}"
                ),
            },
            "POST_JOURNAL": {
                "entry_date": self.mostly(self.choice(DAYS), None),
                "source": self.mostly("MANUAL", "SALES", None),
                "line_spec": self.spec(
                    lambda: f"1200:{amount}:,{self.mostly(4000, 77)}::{amount}4"
                ),
            },
            "REVERSE_JOURNAL": {
                "target_request_id": pick_target_id(
                    self.mostly("POST_JOURNAL", "REVERSE_JOURNAL")
                )
            },
        }
        action = self.one(
            *fields_by_action,
            *["ADD_LINE", "PAY", "RETURN", "APPLY_PROMO"] * 2,
            "SHIP",
            "CONFIRM",
        )
        request_ids_by_action.setdefault(action, []).append(request_id)
        return {
            "request_id": request_id,
            "action": action if self.random() < 0.99 else "DANCE",
            "requested_utc": self.moment(),
            "order_id": order_id,
            "product_id": self.mostly(self.product(), None),
            "warehouse_id": self.mostly(self.one(1, 2, 3), None, 9),
            "qty": self.mostly(self.randrange(1, 9), None, 0, -1, 30),
            "currency_code": self.one(None, self.choice(CURRENCIES)),
            "note": self.one(None, "see\nme"),
        } | fields_by_action[action]

    def merge_request(self):
        source_id, target_id = (
            self.mostly(self.choice(self.customer_ids), None, 404, 1) for _ in "st"
        )
        return {"source_id": source_id, "target_id": target_id}

    def entity_row(self):
        entity = self.choice(list(ENTITY_FILE_SCHEMAS))
        generators = {
            "bigint": lambda: self.number_text(self.randrange(25)),
            "int": lambda: self.number_text(self.one(5, -1, 2.5, BIG)),
            "decimal": lambda: self.number_text(self.one("1.00005", "-7", "1234.5")),
            "date": self.day_text,
            "boolean": lambda: self.one("1", " 0", "true", None),
            "string": lambda: self.dirty(
                self.one("007", 'a,"b"\\', "c\r\nd", f"É{self.randrange(99)}")
            ),
        }
        fields = re.findall(r"(\w+) ([a-z]+)", ENTITY_FILE_SCHEMAS[entity])
        row = self.mostly(
            {name: generators[data_type]() for name, data_type in fields}, None
        )
        return {"entity": self.mostly(entity, "other"), entity: row}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    generator = _TableGenerator(seed)
    request_ids_by_action = {
        "CREATE_PO": [0],
        "POST_JOURNAL": [0],
        "REVERSE_JOURNAL": [0],
    }
    tables = {
        "customers": [
            generator.customer(customer_id) for customer_id in generator.customer_ids
        ],
        "products": [
            generator.product_row(product_id) for product_id in generator.product_ids
        ],
        "fx_rates": list(generator.rates()),
        "promotions": [
            generator.promotion(promotion_id) for promotion_id in range(1, 9)
        ],
        "stock_levels": list(generator.stock()),
        "order_headers": [
            generator.order(order_id) for order_id in generator.order_ids
        ],
        "order_lines": [generator.line(BIG + 3 * i) for i in range(200)],
        "payments": [generator.payment() for _ in range(150)],
        "stock_movements": [generator.movement() for _ in range(150)],
        "order_feed": [line for i in range(150) for line in generator.feed_order(i)],
        "staged_rows": [generator.staged_row() for _ in range(350)],
        "work_requests": [
            generator.request(BIG + 3 * i, request_ids_by_action) for i in range(1400)
        ],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables | {
        "merge_requests": [generator.merge_request() for _ in range(60)],
        "entity_rows": [generator.entity_row() for _ in range(400)],
        "warehouses": [
            {"warehouse_id": warehouse_id, "warehouse_code": code}
            for warehouse_id, code in [(5, "WH01"), (3, "WH01"), (2, "wh01")]
        ],
        "countries": [
            dict(
                zip(["country_code", "country_name", "region", "default_currency"], row)
            )
            for row in [
                ("NL", "France", "EU", "EUR"),
                ("FR", "France", None, None),
                ("GB", "uk", "EU", "GBP"),
                ("GB", "Britain", "UK", "EUR"),
            ]
        ],
    }
