"""Pure-Python reference implementation that applies requests sequentially to plain dicts."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import count

from tests.support.tables import read_rows

TAX_RATE_BY_COUNTRY = {
    "GB": "0.20",
    "FR": "0.20",
    "IE": "0.23",
    "DE": "0.19",
    "CA": "0.05",
}
CURRENCY_BY_COUNTRY = {"GB": "GBP", "IE": "EUR", "DE": "EUR", "FR": "EUR", "CA": "CAD"}
ACCOUNTS = {"1200", "1300", "2200", "4000", "5000", "9999"}
REFERENCE_COLUMNS = {
    "SHIP": "order_id",
    "RETURN": "request_id",
    "RECEIPT": "target_request_id",
}

PRIMARY_KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "promotions": ["promo_code"],
    "stock_levels": ["warehouse_id", "product_id"],
    "order_headers": ["order_id"],
}


class RequestRejected(Exception):
    """Raised when a request fails validation, before it has modified any state."""


def reject_if(condition, reason):
    if condition:
        raise RequestRejected(reason)


def round_half_up(value, places=4):
    scaled = Fraction(value) * 10**places
    magnitude = math.floor(abs(scaled) + Fraction(1, 2))
    return Decimal(magnitude if scaled >= 0 else -magnitude).scaleb(-places)


def items(line_spec):
    entries = [entry for entry in (line_spec or "").split(",") if entry.strip(" ")]
    return [
        [field.strip(" ") for field in f"{entry}::".split(":")][:3] for entry in entries
    ]


def parse_integer(text):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and abs(int(text)) < 2**63
        else None
    )


def amount(text):
    is_valid = (
        re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) and abs(Decimal(text)) < 10**14
    )
    return round_half_up(Decimal(text)) if is_valid else None


def first(*values):
    return next((value for value in values if value is not None), None)


def tier(points):
    thresholds = {"PLATINUM": 50_000, "GOLD": 10_000, "SILVER": 2500}
    return next(
        (name for name, min_points in thresholds.items() if points >= min_points),
        "BRONZE",
    )


class ReferenceRetailer:
    """In-memory model of all tables, with one handler method per request action."""

    def __init__(self, input_dir):
        self.tables = defaultdict(list)
        for name in (
            *PRIMARY_KEYS,
            "order_lines",
            "payments",
            "fx_rates",
            "work_requests",
        ):
            self.tables[name] = read_rows(input_dir, name)
        self.index = {
            name: {
                tuple(row[column] for column in key_columns): row
                for row in self.tables[name]
            }
            for name, key_columns in PRIMARY_KEYS.items()
        }
        self.lines = defaultdict(list)
        for line in sorted(
            self.tables["order_lines"], key=lambda line: line["order_line_id"]
        ):
            self.lines[line["order_id"]].append(line)
        self.documents = {}
        self.submitted = read_rows(input_dir, "stock_movements")
        self.ledger_ids = count(1)
        self.counters = Counter()

    def apply(self, *actions, post_movements=False):
        """Apply requests for the given actions (all by default) and return their outcomes."""
        outcomes = []
        pending = self.submitted if post_movements else []
        pending.sort(
            key=lambda row: (row["created_utc"], row["movement_id"]), reverse=True
        )
        for request in sorted(
            self.tables["work_requests"], key=lambda row: row["request_id"]
        ):
            while pending and pending[-1]["created_utc"] < request["requested_utc"]:
                self.post_submitted(pending.pop())
            if actions and request["action"] not in actions:
                continue
            self.request = request
            outcome = {"request_id": request["request_id"], "action": request["action"]}
            try:
                handler = getattr(self, f"do_{request['action'].lower()}", None)
                reject_if(handler is None, "Unknown action")
                outcome |= handler(request)
                if order := self.find("order_headers", outcome.get("order_id")):
                    outcome["order_status"] = order["status"]
                    if request["action"] != "RETURN":
                        order["modified_utc"] = request["requested_utc"]
            except RequestRejected as exc:
                outcome["reject_reason"] = str(exc)
            outcomes.append(outcome)
        for movement in reversed(pending):
            self.post_submitted(movement)
        self.tables["doc_counters"] = [
            {"prefix": prefix, "counter": counter}
            for prefix, counter in self.counters.items()
        ]
        return outcomes

    def find(self, table, *key):
        return self.index[table].get(key)

    def insert(self, table, **row):
        self.tables[table].append(row)
        if table in PRIMARY_KEYS:
            self.index[table][
                tuple(row[column] for column in PRIMARY_KEYS[table])
            ] = row
        return row

    def next_id(self, table, column):
        return max((row[column] for row in self.tables[table]), default=0) + 1

    def number(self, prefix):
        self.counters[prefix] += 1
        return (
            f"{prefix}-{self.request['requested_utc'].year}-{self.counters[prefix]:06d}"
        )

    def order(self):
        order = self.find("order_headers", self.request["order_id"])
        reject_if(order is None, "Order not found")
        return order, self.lines[order["order_id"]]

    def target(self, prefix, reject_reason):
        key = prefix, self.request["target_request_id"]
        reject_if(
            key not in self.documents or key[1] > self.request["request_id"],
            reject_reason,
        )
        return self.documents[key]

    def of_product(self, product_id, column):
        return (self.find("products", product_id) or {}).get(column)

    def convert(self, value, from_currency, to_currency, as_of):
        def get_latest_rate(*pair):
            quotes = [
                (rate["rate_date"], rate["rate"])
                for rate in self.tables["fx_rates"]
                if (rate["from_currency"], rate["to_currency"]) == pair
                and rate["rate_date"] <= as_of
            ]
            return max(quotes)[1] if quotes else None

        if from_currency == to_currency or value is None:
            return value
        inverse_rate = get_latest_rate(to_currency, from_currency)
        rate = first(
            get_latest_rate(from_currency, to_currency),
            round_half_up(1 / Fraction(inverse_rate), 8) if inverse_rate else 1,
        )
        return round_half_up(Fraction(value) * Fraction(rate))

    def stock(self, warehouse_id, product_id):
        if row := self.find("stock_levels", warehouse_id, product_id):
            return row
        warehouse_rows = [
            r for r in self.tables["stock_levels"] if r["warehouse_id"] == warehouse_id
        ]
        return self.insert(
            "stock_levels",
            warehouse_id=warehouse_id,
            product_id=product_id,
            warehouse_active=max(
                (row["warehouse_active"] for row in warehouse_rows), default=True
            ),
            **dict.fromkeys(["qty_on_hand", "qty_allocated", "qty_on_order"], 0),
        )

    def available(self, warehouse_id, product_id):
        row = self.find("stock_levels", warehouse_id, product_id)
        return row["qty_on_hand"] - row["qty_allocated"] if row else 0

    def post_submitted(self, movement):
        movement_type = movement["movement_type"]
        qty = movement["qty"]
        if movement_type in (
            "RECEIPT",
            "RETURN",
            "TRANSFER_IN",
            "SHIP",
            "TRANSFER_OUT",
        ):
            qty = -abs(qty) if movement_type in ("SHIP", "TRANSFER_OUT") else abs(qty)
        source_fields = {name: movement[name] for name in ("created_utc", "ref_id")}
        source_fields |= {"submitted_id": movement["movement_id"], "request_id": None}
        stock_key = movement["warehouse_id"], movement["product_id"]
        self.move(*stock_key, movement_type, qty, movement["unit_cost"], source_fields)

    def move(
        self,
        warehouse_id,
        product_id,
        movement_type,
        qty,
        unit_cost=None,
        source_fields=None,
    ):
        source_fields = source_fields or {
            "submitted_id": None,
            "request_id": self.request["request_id"],
            "created_utc": self.request["requested_utc"],
            "ref_id": self.request.get(REFERENCE_COLUMNS.get(movement_type)),
        }
        row = self.stock(warehouse_id, product_id)
        row["qty_on_hand"] += qty
        self.insert(
            "stock_ledger",
            ledger_id=next(self.ledger_ids),
            on_hand_after=row["qty_on_hand"],
            warehouse_id=warehouse_id,
            product_id=product_id,
            movement_type=movement_type,
            qty=qty,
            unit_cost=first(unit_cost, self.of_product(product_id, "unit_cost")),
            **source_fields,
        )
        return row

    def pay(self, order, method, payment_amount, currency, status):
        self.insert(
            "payments",
            payment_id=self.next_id("payments", "payment_id"),
            order_id=order["order_id"],
            payment_method=method,
            amount=payment_amount,
            currency_code=currency,
            status=status,
            processed_utc=self.request["requested_utc"],
        )

    def award(self, order, txn_type, points):
        if customer := self.find("customers", order["customer_id"]):
            account = customer["loyalty"] = customer["loyalty"] or {}
            account["points_balance"] = (account.get("points_balance") or 0) + points
            account["lifetime_points"] = (account.get("lifetime_points") or 0) + max(
                points, 0
            )
            account["tier"] = tier(account["lifetime_points"])
            if points:
                foreign_keys = {
                    name: order[name] for name in ("customer_id", "order_id")
                }
                self.insert(
                    "loyalty_transactions",
                    **foreign_keys,
                    txn_type=txn_type,
                    points=points,
                )

    def retotal(self, order, lines):
        for line in lines:
            net = line["unit_price"] * line["qty"] - line["line_discount"]
            line["line_tax"] = round_half_up(net * line["tax_rate"])
            line["line_total"] = round_half_up(net * (1 + line["tax_rate"]))
        order["subtotal"] = sum(line["unit_price"] * line["qty"] for line in lines)
        order["tax_total"] = sum(line["line_tax"] for line in lines)
        discounts = order["discount_total"] + sum(
            line["line_discount"] for line in lines
        )
        tax_and_shipping = order["tax_total"] + order["shipping_total"]
        order["grand_total"] = order["subtotal"] - discounts + tax_and_shipping

    def do_create_order(self, request):
        customer = self.find("customers", request["customer_id"]) or {}
        reject_if(
            customer.get("status") != "ACTIVE", "Customer not found or not active"
        )
        addresses = [
            (address["is_default"] is not True, address["address_id"])
            for address in customer["addresses"] or []
            if address
            and address["address_type"] == "SHIP"
            and address["address_id"] is not None
        ]
        order_id = self.next_id("order_headers", "order_id")
        order = self.insert(
            "order_headers",
            order_id=order_id,
            order_no=f"ORD-{request['requested_utc'].year}-{order_id:06d}",
            customer_id=request["customer_id"],
            order_date=request["requested_utc"],
            status="NEW",
            currency_code=first(
                request["currency_code"],
                CURRENCY_BY_COUNTRY.get(customer["country_code"]),
                "USD",
            ),
            promotion_id=None,
            warehouse_id=1,
            **dict.fromkeys(
                ["ship_address_id", "bill_address_id"],
                min(addresses, default=[0, None])[1],
            ),
            **dict.fromkeys(
                ["subtotal", "discount_total", "tax_total", "shipping_total"], 0
            ),
            **dict.fromkeys(["grand_total", "paid_amount"], 0),
        )
        return order | {"doc_number": order["order_no"]}

    def do_add_line(self, request):
        reject_if((request["qty"] or 0) <= 0, "Qty must be positive")
        order, lines = self.order()
        customer = self.find("customers", order["customer_id"])
        reject_if(customer is None, "Order not found")
        reject_if(
            order["status"] not in ("NEW", "CONFIRMED"),
            "Order not editable in current status",
        )
        product = self.find("products", request["product_id"]) or {}
        reject_if(
            product.get("status") != "ACTIVE", "Product not found or discontinued"
        )
        order_date = order["order_date"].date()
        currency = order["currency_code"]
        effective_prices = [
            (order_date - entry["effective_from"], entry["unit_price"])
            for entry in product["prices"] or []
            if entry and entry["is_active"] and entry["currency_code"] == currency
            if entry["unit_price"] is not None and entry["effective_from"]
            if entry["effective_from"]
            <= order_date
            <= (entry["effective_to"] or order_date)
        ]
        fallback = self.convert(product["list_price"], "USD", currency, order_date)
        price = first(
            request["override_price"], min(effective_prices, default=[0, fallback])[1]
        )
        reject_if(price is None, "Could not resolve price for product")
        country = customer["country_code"]
        is_tax_exempt = country in ("GB", "IE") and product["category_id"] in (12, 19)
        line = first(
            *(line for line in lines if line["product_id"] == request["product_id"])
        )
        if line is None:
            line = self.insert(
                "order_lines",
                order_id=order["order_id"],
                line_no=max((line["line_no"] for line in lines), default=0) + 1,
                product_id=request["product_id"],
                unit_price=price,
                tax_rate=Decimal(
                    0 if is_tax_exempt else TAX_RATE_BY_COUNTRY.get(country, 0)
                ),
                **dict.fromkeys(
                    ["qty", "line_discount", "qty_shipped", "qty_returned"], 0
                ),
            )
            lines.append(line)
        line["qty"] += request["qty"]
        self.retotal(order, lines)
        return line | {"line_qty": line["qty"]}

    def do_apply_promo(self, request):
        order, lines = self.order()
        promo = self.find(
            "promotions", request["promo_code"] and request["promo_code"].strip(" ")
        )
        reject_if(promo is None, "Unknown promo code")
        reject_if(not promo["is_active"], "Promotion inactive")
        order_date = order["order_date"].date()
        subtotal = order["subtotal"]
        is_effective = (
            promo["effective_from"]
            <= order_date
            <= (promo["effective_to"] or order_date)
        )
        reject_if(not is_effective, "Promotion not in effective window")
        reject_if(
            subtotal < first(promo["min_spend"], subtotal),
            "Subtotal below minimum spend",
        )
        is_fully_redeemed = promo["times_redeemed"] >= first(
            promo["max_redemptions"], math.inf
        )
        reject_if(is_fully_redeemed, "Promotion fully redeemed")
        eligible_subtotal = subtotal
        if promo["category_id"] is not None:
            eligible_subtotal = sum(
                line["unit_price"] * line["qty"]
                for line in lines
                if self.of_product(line["product_id"], "category_id")
                == promo["category_id"]
            )
        discount_by_type = {
            "PCT": Fraction(eligible_subtotal * (promo["discount_pct"] or 0)) / 100,
            "AMOUNT": promo["discount_amt"] or 0,
        }
        discount = min(
            round_half_up(discount_by_type.get(promo["promo_type"], 0)), subtotal
        )
        promo["times_redeemed"] += 1
        order.update(promotion_id=promo["promotion_id"], discount_total=discount)
        self.retotal(order, lines)
        foreign_keys = {
            "order_id": order["order_id"],
            "promotion_id": promo["promotion_id"],
        }
        return promo | self.insert(
            "redemptions", **foreign_keys, discount_applied=discount
        )

    def do_confirm(self, request):
        order, lines = self.order()
        reject_if(order["status"] != "NEW", "Only NEW orders can be confirmed")
        reject_if(order["warehouse_id"] is None, "Order has no warehouse assigned")
        reject_if(not lines, "Cannot confirm an empty order")
        order["status"], total_allocated = "CONFIRMED", 0
        for line in lines:
            stock_key = order["warehouse_id"], line["product_id"]
            if allocated := max(min(line["qty"], self.available(*stock_key)), 0):
                self.stock(*stock_key)["qty_allocated"] += allocated
                total_allocated += allocated
            if allocated < line["qty"] and not request["allow_backorder"]:
                order["status"] = "ONHOLD"
        return {
            "order_id": order["order_id"],
            "new_status": order["status"],
            "qty_requested": sum(line["qty"] for line in lines),
            "qty_allocated": total_allocated,
        }

    def do_pay(self, request):
        order, _ = self.order()
        reject_if(
            order["status"] in ("CANCELLED", "COMPLETED"), "Cannot pay a closed order"
        )
        payment_amount = request["amount"]
        method = request["payment_method"]
        reject_if(payment_amount is None or method is None, "Missing amount or method")
        currency = first(request["currency_code"], order["currency_code"])
        self.pay(order, method, payment_amount, currency, "CAPTURED")
        payment_amount = self.convert(
            payment_amount,
            currency,
            order["currency_code"],
            request["requested_utc"].date(),
        )
        order["paid_amount"] += payment_amount
        if (
            order["status"] == "CONFIRMED"
            and order["paid_amount"] >= order["grand_total"]
        ):
            order["status"] = "PAID"
        return {
            "order_id": order["order_id"],
            "order_amount": payment_amount,
            "paid_after": order["paid_amount"],
            "status_after": order["status"],
        }

    def do_ship(self, request):
        order, lines = self.order()
        is_shippable = order["status"] in ("PAID", "PICKING", "SHIPPED")
        reject_if(not is_shippable, "Order not in a shippable status")
        unshipped_lines = [line for line in lines if line["qty"] > line["qty_shipped"]]
        reject_if(not unshipped_lines, "Nothing left to ship")
        reject_if(order["warehouse_id"] is None, "Order has no warehouse assigned")
        shipment_key = {"shipment_id": request["request_id"]}
        self.insert(
            "shipments", **shipment_key, order_id=order["order_id"], status="SHIPPED"
        )
        totals = Counter(lines_shipped=len(unshipped_lines))
        for line in unshipped_lines:
            units, line["qty_shipped"] = line["qty"] - line["qty_shipped"], line["qty"]
            self.insert("shipment_lines", **shipment_key, qty=units)
            row = self.move(order["warehouse_id"], line["product_id"], "SHIP", -units)
            row["qty_allocated"] = max(row["qty_allocated"] - units, 0)
            cost = units * (self.of_product(line["product_id"], "unit_cost") or 0)
            totals.update(units_shipped=units, cost_shipped=cost)
        order["status"] = "COMPLETED"
        points = max(math.floor(order["subtotal"] - order["discount_total"]), 0)
        self.award(order, "EARN", points)
        return {"order_id": order["order_id"], "points_earned": points, **totals}

    def do_cancel(self, request):
        order, lines = self.order()
        status = order["status"]
        reject_if(
            status in ("SHIPPED", "COMPLETED"), "Shipped orders must go through returns"
        )
        reject_if(status == "CANCELLED", "Order already cancelled")
        totals = Counter(qty_released=0, payments_refunded=0, amount_refunded=0)
        for line in (
            lines if status in ("CONFIRMED", "ONHOLD", "PICKING", "PAID") else []
        ):
            if row := self.find(
                "stock_levels", order["warehouse_id"], line["product_id"]
            ):
                released = max(min(line["qty"], row["qty_allocated"]), 0)
                row["qty_allocated"] -= released
                totals.update(qty_released=released)
        for payment in self.tables["payments"] if order["paid_amount"] > 0 else []:
            if (payment["order_id"], payment["status"]) == (
                order["order_id"],
                "CAPTURED",
            ):
                payment["status"] = "REFUNDED"
                totals.update(payments_refunded=1, amount_refunded=payment["amount"])
        order.update(status="CANCELLED", paid_amount=0)
        return {"order_id": order["order_id"], "previous_status": status, **totals}

    def do_return(self, request):
        order, lines = self.order()
        is_shipped = order["status"] in ("SHIPPED", "COMPLETED")
        reject_if(not is_shipped, "Only shipped/completed orders can be returned")
        lines_by_id = {
            line["order_line_id"]: line for line in lines if "order_line_id" in line
        }
        requested_qty = Counter()
        for line_id, qty, _ in items(request["line_spec"]) or [["", "", ""]]:
            reject_if(
                parse_integer(line_id) not in lines_by_id
                or (parse_integer(qty) or 0) <= 0,
                "Bad line spec",
            )
            requested_qty[parse_integer(line_id)] += parse_integer(qty)
        for line_id, units in requested_qty.items():
            returnable = (
                lines_by_id[line_id]["qty_shipped"]
                - lines_by_id[line_id]["qty_returned"]
            )
            reject_if(units > returnable, "Return qty exceeds shipped quantity")
        restock = request["restock"] is not False and order["warehouse_id"] is not None
        return_key = {"return_id": request["request_id"]}
        refund = 0
        for line_id, units in sorted(requested_qty.items()):
            line = lines_by_id[line_id]
            line["qty_returned"] += units
            line_refund = line["qty"] and round_half_up(
                Fraction(line["line_total"]) * units / line["qty"]
            )
            refund += line_refund
            self.insert(
                "return_lines",
                **return_key,
                qty=units,
                refund_amount=line_refund,
                restock=restock,
            )
            if restock:
                self.move(order["warehouse_id"], line["product_id"], "RETURN", units)
        rma_number = self.number("RMA")
        self.insert(
            "returns",
            **return_key,
            rma_number=rma_number,
            refund_amount=refund,
            status="REFUNDED",
        )
        self.pay(order, "STORECREDIT", -refund, order["currency_code"], "REFUNDED")
        grand_total = Fraction(order["grand_total"])
        pre_tax_ratio = (
            round_half_up(1 - Fraction(order["tax_total"]) / grand_total, 6)
            if grand_total
            else 1
        )
        points = -math.floor(refund * pre_tax_ratio) if refund > 0 else 0
        self.award(order, "REDEEM", points)
        return {
            "order_id": order["order_id"],
            "doc_number": rma_number,
            "units_returned": requested_qty.total(),
            "units_restocked": requested_qty.total() if restock else 0,
            "refund_amount": refund,
            "points": points,
        }

    def do_transfer(self, request):
        required_fields = ("warehouse_id", "to_warehouse_id", "product_id", "qty")
        source, destination, product_id, qty = arguments = [
            request[name] for name in required_fields
        ]
        reject_if(None in arguments, "Missing argument")
        reject_if(qty <= 0, "Qty must be positive")
        reject_if(source == destination, "Source and destination are the same")
        reject_if(
            self.available(source, product_id) < qty,
            "Insufficient available stock at source",
        )
        self.move(source, product_id, "TRANSFER_OUT", -qty)
        self.move(destination, product_id, "TRANSFER_IN", qty)
        return {
            "source_available": self.available(source, product_id),
            "destination_available": self.available(destination, product_id),
        }

    def do_count(self, request):
        stock_key = {name: request[name] for name in ("warehouse_id", "product_id")}
        reject_if(None in (*stock_key.values(), request["qty"]), "Missing argument")
        row = self.stock(**stock_key)
        quantities = {"system_qty": row["qty_on_hand"], "counted_qty": request["qty"]}
        if adjustment := request["qty"] - row["qty_on_hand"]:
            self.move(*stock_key.values(), "ADJUST", adjustment)
        row["last_counted_utc"] = request["requested_utc"]
        if abs(adjustment) > 25:
            self.insert(
                "stock_count_alerts", **stock_key, **quantities, adjustment=adjustment
            )
        return {
            **stock_key,
            **quantities,
            "adjustment": adjustment,
            "is_alert": abs(adjustment) > 25,
        }

    def do_create_po(self, request):
        def get_supplier_value(column):
            rows = [
                p
                for p in self.tables["products"]
                if p["supplier_id"] == request["supplier_id"]
            ]
            return max(
                (row[column] for row in rows if row[column] is not None), default=None
            )

        is_active = request["supplier_id"] is not None and get_supplier_value(
            "supplier_active"
        )
        reject_if(not is_active, "Supplier not found or inactive")
        reject_if(request["warehouse_id"] is None, "Missing warehouse")
        requested_items = [
            (parse_integer(p), parse_integer(q), amount(c))
            for p, q, c in items(request["line_spec"])
        ]
        reject_if(any(None in item[:2] for item in requested_items), "Bad line spec")
        po_key = {"purchase_order_id": request["request_id"]}
        lines = [
            self.insert(
                "purchase_order_lines",
                **po_key,
                line_no=line_no,
                product_id=product_id,
                qty_ordered=qty,
                qty_received=0,
                unit_cost=first(cost, self.of_product(product_id, "unit_cost"), 0),
            )
            for line_no, (product_id, qty, cost) in enumerate(requested_items, 1)
            if self.find("products", product_id)
        ]
        for line in lines:
            row = self.stock(request["warehouse_id"], line["product_id"])
            row["qty_on_order"] += line["qty_ordered"]
        lead_time = timedelta(first(get_supplier_value("lead_time_days"), 7))
        line_costs = [line["qty_ordered"] * line["unit_cost"] for line in lines]
        order = self.insert(
            "purchase_orders",
            **po_key,
            **{name: request[name] for name in ("supplier_id", "warehouse_id")},
            po_number=self.number("PO"),
            status="DRAFT",
            expected_date=request["requested_utc"].date() + lead_time,
            currency_code=CURRENCY_BY_COUNTRY.get(
                get_supplier_value("supplier_country"), "USD"
            ),
            line_count=len(lines),
            total_qty=sum(line["qty_ordered"] for line in lines) if lines else None,
            total_cost=sum(line_costs) if lines else None,
        )
        self.documents["PO", request["request_id"]] = order, lines
        return order | {"doc_number": order["po_number"]}

    def do_receive_po(self, request):
        order, lines = self.target("PO", "PO not found")
        reject_if(order["status"] == "RECEIVED", "PO already closed")
        lines_by_number = {line["line_no"]: line for line in lines}
        receipts = [
            (lines_by_number.get(parse_integer(n)), parse_integer(q))
            for n, q, _ in items(request["line_spec"])
        ]
        reject_if(any(None in item for item in receipts), "Bad line spec")
        if request["line_spec"] is None:
            receipts = [
                (line, line["qty_ordered"] - line["qty_received"]) for line in lines
            ]
        totals = Counter(units_received=0, value_received=0)
        for line, units in receipts:
            if units > 0:
                product_id = line["product_id"]
                cost = line["unit_cost"]
                line["qty_received"] += units
                row = self.move(
                    order["warehouse_id"], product_id, "RECEIPT", units, cost
                )
                row["qty_on_order"] = max(row["qty_on_order"] - units, 0)
                self.find("products", product_id)["unit_cost"] = cost
                totals.update(units_received=units, value_received=units * cost)
        is_partial = any(line["qty_received"] < line["qty_ordered"] for line in lines)
        order["status"] = "PARTIAL" if is_partial else "RECEIVED"
        return {
            "target_request_id": order["purchase_order_id"],
            "status_after": order["status"],
            **totals,
        }

    def book(self, entry_date, source, description, lines):
        shared_fields = {
            "journal_id": self.request["request_id"],
            "entry_date": entry_date,
        }
        for line_no, account, debit, credit in lines:
            amounts = {"debit_amount": debit, "credit_amount": credit}
            self.insert(
                "journal_lines",
                **shared_fields,
                line_no=line_no,
                account_code=account,
                **amounts,
            )
        header = {"source": source, "description": description, "status": "POSTED"}
        return self.insert(
            "journals", **shared_fields, **header, journal_no=self.number("JNL")
        )

    def do_post_journal(self, request):
        lines = [
            (line_no, account, amount(debit) or 0, amount(credit) or 0)
            for line_no, (account, debit, credit) in enumerate(
                items(request["line_spec"]), 1
            )
            if account in ACCOUNTS
        ]
        reject_if(
            None in (request["entry_date"], request["source"]), "Missing date or source"
        )
        imbalance = abs(sum(debit - credit for _, _, debit, credit in lines))
        reject_if(imbalance > Decimal("0.005"), "Journal does not balance")
        entry = self.book(
            request["entry_date"], request["source"], request["note"], lines
        )
        self.documents["JNL", request["request_id"]] = entry, lines
        return {"doc_number": entry["journal_no"]}

    def do_reverse_journal(self, request):
        entry, lines = self.target("JNL", "Journal not found")
        reject_if(entry["status"] != "POSTED", "Only POSTED journals can be reversed")
        entry["status"] = "REVERSED"
        description = f"REVERSAL of {entry['journal_id']}: {entry['description'] or ''}"
        reversal_lines = [
            (line_no, account, credit, debit)
            for line_no, account, debit, credit in lines
        ]
        reversal = self.book(entry["entry_date"], "MANUAL", description, reversal_lines)
        return {"doc_number": reversal["journal_no"]}
