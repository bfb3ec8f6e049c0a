"""Row-by-row Python reference implementation of the loads, used to validate the Spark jobs."""

import hashlib
import operator
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse import schemas

AMOUNTS = ["gross_sales", "net_sales", "discount", "profit", "unit_price"]
ROW_HASH = "dwh_row_hash"
DQ_ERROR_CODES = {"customers": 50001, "orders": 50002, "products": 50003}


class ReferenceWarehouse:
    """In-memory warehouse of row lists and dicts. ``steps`` holds the step log as dicts."""

    def __init__(self, dim_customers=(), dim_products=(), fact_orders=()):
        self.bronze = {entity: [] for entity in schemas.ENTITIES}
        self.silver = {entity: {} for entity in schemas.ENTITIES}
        self.dimensions = {
            "customers": {row["customer_id"]: row for row in dim_customers},
            "products": {row["product_id"]: row for row in dim_products},
        }
        self.fact = {(row["order_id"], row["product_key"]): row for row in fact_orders}
        self.steps = []
        self.backlog = {}
        self.monthly_sales = []
        self._delivery_no = None

    def load_files(self, file_lines):
        for self._delivery_no in sorted({row["delivery_no"] for row in file_lines}):
            for entity in schemas.ENTITIES:
                self._bronze(
                    entity, [r for r in self._sent(file_lines) if r["entity"] == entity]
                )
                self._silver(entity, self.bronze[entity])
            self._gold()
        return self

    def load_files_table_by_table(self, file_lines):
        for self._delivery_no in sorted({row["delivery_no"] for row in file_lines}):
            for entity in ("orders", "customers", "products"):
                self._bronze(
                    entity, [r for r in self._sent(file_lines) if r["entity"] == entity]
                )
                self._silver(entity, self.bronze[entity])
                self._gold([entity])
            self._gold(["orders"])
        return self

    def load_backlog(self, backlog):
        self.backlog = backlog
        delivery_numbers = {
            row["delivery_no"] for rows in backlog.values() for row in rows
        }
        for self._delivery_no in sorted(delivery_numbers):
            for entity, rows in backlog.items():
                self._silver(entity, self._sent(rows))
            self._gold()
            self.monthly_sales += self._summary()
        return self

    def star_lines(self):
        customers = {
            row["customer_key"]: row for row in self.dimensions["customers"].values()
        }
        products = {
            row["product_key"]: row for row in self.dimensions["products"].values()
        }
        return [
            row | customers[row["customer_key"]] | products[row["product_key"]]
            for row in self.fact.values()
            if row["customer_key"] in customers and row["product_key"] in products
        ]

    def traced_lines(self):
        value_columns = ["customer_id", *schemas.ORDER_VALUES.names]
        line_key = operator.itemgetter("order_id", "product_id")
        silver_counts = Counter(map(line_key, self.silver["orders"].values()))
        fact_by_key = {
            line_key(row): row for row in self._labelled_fact() if "product_id" in row
        }
        versions = {
            line_key(row): []
            for row in self.backlog["orders"]
            if None not in line_key(row)
        }
        for row in self.backlog["orders"]:
            if not _has_null([row], schemas.ORDER_IDS):
                with suppress(ValueError):
                    versions[line_key(row)].append(row | clean_row("orders", row))

        def recency_key(row):
            return [
                (row[name] is not None, row[name])
                for name in ["delivery_no", *value_columns]
            ]

        for key, rows in versions.items():
            latest, fact_row = max(rows, key=recency_key, default={}), fact_by_key.get(
                key, {}
            )
            latest = latest and latest | {
                name: _round(latest[name], 2) for name in AMOUNTS
            }
            status_conditions = {
                "UNREADABLE": not latest,
                "NOT_LOADED": not fact_row and not silver_counts[key],
                "STUCK_IN_SILVER": not fact_row,
                "DIFFERS": any(
                    latest.get(name) != fact_row.get(name) for name in value_columns
                ),
                "MATCHED": True,
            }
            yield (
                dict(zip(["order_id", "product_id"], key))
                | {
                    "last_delivery": latest.get("delivery_no"),
                    "silver_rows": silver_counts[key],
                }
                | {"status": next(filter(status_conditions.get, status_conditions))}
                | {f"source_{name}": latest.get(name) for name in AMOUNTS}
                | {f"fact_{name}": fact_row.get(name) for name in AMOUNTS}
            )

    def _sent(self, rows):
        return [row for row in rows if row["delivery_no"] == self._delivery_no]

    def _bronze(self, entity, lines):
        try:
            rows = [
                parse_line(entity, r["line_text"]) for r in lines if r["line_no"] != 1
            ]
        except ValueError:
            lines = None
        if not lines:
            return self._log("bronze", entity, None, None, refused=True)
        self.bronze[entity] = rows
        return self._log("bronze", entity, None, None, inserted=len(rows))

    def _silver(self, entity, rows):
        target = self.silver[entity]
        try:
            cleaned = [clean_row(entity, row) for row in rows]
        except ValueError:
            return self._log("silver", entity, len(rows), None, refused=True)

        if entity == "orders":
            key, id_columns, grain = (
                ROW_HASH,
                schemas.ORDER_IDS,
                ["order_id", "product_id"],
            )
        else:
            key = schemas.BRONZE[entity].names[0]
            id_columns = grain = [key]
        delta = [
            r for r in cleaned if target.get(r[key], {}).get(ROW_HASH) != r[ROW_HASH]
        ]
        log_args = ("silver", entity, len(rows), len(delta))
        if _has_null(delta, id_columns) or _has_duplicates(delta, grain):
            return self._log(*log_args, refused=True, gate_error=DQ_ERROR_CODES[entity])
        updated = sum(row[key] in target for row in delta)
        target.update({row[key]: row for row in delta})
        return self._log(*log_args, updated=updated, inserted=len(delta) - updated)

    def _gold(self, entities=schemas.ENTITIES):
        if "customers" in entities:
            self._dimension("customers", required=["first_name", "last_name"])
        if "products" in entities:
            self._dimension("products", required=schemas.PRODUCTS.names)
        if "orders" in entities:
            self._fact()

    def _labelled_fact(self):
        """Yield fact rows left-joined to the customer and product dimensions."""
        customers = {
            row["customer_key"]: row for row in self.dimensions["customers"].values()
        }
        products = {
            row["product_key"]: row for row in self.dimensions["products"].values()
        }
        for row in self.fact.values():
            customer = customers.get(row["customer_key"], {})
            yield row | customer | products.get(row["product_key"], {})

    def _summary(self):
        groups = defaultdict(list)
        for row in self._labelled_fact():
            month = row["order_date"].replace(day=1)
            groups[
                self._delivery_no, month, row.get("country"), row.get("category")
            ].append(row)
        return [
            dict(zip(["delivery_no", "order_month", "country", "category"], group_key))
            | {
                f"total_{name}": sum(row[name] for row in rows)
                for name in ["quantity", *AMOUNTS]
            }
            | {"total_lines": len(rows)}
            for group_key, rows in groups.items()
        ]

    def _dimension(self, entity, required):
        target = self.dimensions[entity]
        source = self.silver[entity]
        surrogate_key, natural_key, *attributes = schemas.GOLD[f"dim_{entity}"].names

        def get_changed_columns(row):
            existing = target[row[natural_key]]
            return [
                a
                for a in attributes
                if _normalize_for_comparison(row[a])
                != _normalize_for_comparison(existing[a])
            ]

        inserts = [row for key, row in sorted(source.items()) if key not in target]
        updates = [
            row
            for key, row in source.items()
            if key in target and get_changed_columns(row)
        ]
        log_args = ("gold", f"dim_{entity}", len(source), len(inserts) + len(updates))
        if entity == "products":
            updates = [
                row
                for row in updates
                if any(row[a] is not None for a in get_changed_columns(row))
            ]
        if _has_null(inserts + updates, required):
            return self._log(*log_args, refused=True)
        max_key = max((row[surrogate_key] for row in target.values()), default=100)
        target.update(
            {row[natural_key]: target[row[natural_key]] | row for row in updates}
        )
        target.update(
            {
                r[natural_key]: r | {surrogate_key: n}
                for n, r in enumerate(inserts, max_key + 1)
            }
        )
        return self._log(*log_args, updated=len(updates), inserted=len(inserts))

    def _fact(self):
        delta = []
        for row in self.silver["orders"].values():
            fact_row = row | {name: _round(row[name], 2) for name in AMOUNTS}
            for dimension in ("customer", "product"):
                dim_row = self.dimensions[f"{dimension}s"].get(
                    row[f"{dimension}_id"], {}
                )
                fact_row[f"{dimension}_key"] = dim_row.get(f"{dimension}_key")
            if (fact_row["order_id"], fact_row["product_key"]) not in self.fact:
                delta.append(fact_row)
        log_args = ("gold", "fact_orders", len(self.silver["orders"]), len(delta))
        required = set(schemas.FACT_ORDERS.names) - {"shipping_date"}
        if _has_null(delta, required) or _has_duplicates(
            delta, ["order_id", "product_key"]
        ):
            return self._log(*log_args, refused=True)
        self.fact.update({(row["order_id"], row["product_key"]): row for row in delta})
        return self._log(*log_args, inserted=len(delta))

    def _log(
        self,
        layer,
        table,
        source_count,
        delta_count,
        updated=0,
        inserted=0,
        refused=False,
        **overrides,
    ):
        loaded = updated + inserted
        status = (
            "FAILED"
            if refused
            else "NO_OPERATION" if delta_count == 0 else "SUCCESSFUL"
        )
        gold = {f"dim_{entity}": rows for entity, rows in self.dimensions.items()}
        layers = {"bronze": self.bronze, "silver": self.silver}
        layers["gold"] = gold | {"fact_orders": self.fact}
        step = {
            "delivery_no": self._delivery_no,
            "job_no": len(self._sent(self.steps)) + 1,
            "rows_in_table": len(layers[layer][table]),
            "rows_in_warehouse": sum(
                sum(map(len, tables.values())) for tables in layers.values()
            ),
            "ingest_layer": layer,
            "ingest_table": table,
            "load_type": "FULL" if layer == "bronze" else "INCREMENTAL",
            "step_status": status,
            "rows_in_source": source_count,
            "rows_to_load": delta_count,
            "rows_updated": updated,
            "rows_inserted": inserted,
            "rows_loaded": loaded,
            "rows_diff": None if delta_count is None else delta_count - loaded,
            "gate_error": None,
        }
        self.steps.append(step | overrides)


def parse_line(entity, text):
    """Parse a line into a bronze row. Raise ValueError if it is malformed."""
    row = {}
    for column, field in zip(schemas.BRONZE[entity], text.split(";"), strict=True):
        bits = {schemas.INT: 31, schemas.LONG: 63}.get(column.dataType)
        if bits and field:
            if (
                not re.fullmatch("-?[0-9]+", field)
                or not -(2**bits) <= int(field) < 2**bits
            ):
                raise ValueError(field)
            row[column.name] = int(field)
        elif len(field) > (200 if column.name == "product_name" else 50):
            raise ValueError(field)
        else:
            row[column.name] = field or None
    return row


def clean_row(entity, row):
    """Return the cleansed silver row with its hash. Raise ValueError if conversion fails."""
    columns = schemas.BRONZE[entity].names
    row = {n: row[n].strip(" ") if isinstance(row[n], str) else row[n] for n in columns}
    if (row.get("country") or "").upper() == "USA":
        row["country"] = "United States"
    if entity == "orders":
        row, columns = _clean_order(row), [
            "order_id",
            "customer_id",
            "product_id",
            "quantity",
        ]
    hash_input = "|".join(
        "" if row[name] is None else str(row[name]).upper() for name in columns
    )
    return row | {ROW_HASH: hashlib.sha256(hash_input.encode()).hexdigest()}


def _clean_order(row):
    parsed = [
        _parse_amount(row[name])
        for name in ("sales", "discount", "profit", "unit_price")
    ]
    (sales, discount, profit, price), quantity = parsed, row["quantity"]
    gross = sales
    if price and quantity is not None:
        gross = abs(quantity * price)
    elif price and (sales is None or sales <= 0):
        gross = None
    if not price:
        price = _round(sales / quantity, 3) if quantity and sales is not None else None
    net = None if None in (gross, discount) else _round((1 - discount) * gross, 2)
    if any(abs(amount or 0) >= 10**7 for amount in [*parsed, gross, net]):
        raise ValueError(row)
    dates = {name: _parse_date(row[name]) for name in ("order_date", "shipping_date")}
    return (
        row
        | dates
        | dict(zip(AMOUNTS, [gross, net, discount, profit, price and abs(price)]))
    )


def _parse_amount(text):
    if text is not None and not re.fullmatch("-?[0-9]+([.,][0-9]+)?", text):
        raise ValueError(text)
    return None if text is None else _round(Decimal(text.replace(",", ".")), 2)


def _parse_date(text):
    if text is not None and not re.fullmatch("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        raise ValueError(text)
    return None if text is None else date(*map(int, reversed(text.split("/"))))


def _round(amount, places):
    return (
        None
        if amount is None
        else amount.quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    )


def _normalize_for_comparison(value):
    return (
        None
        if value in ("", -1)
        else value.upper() if isinstance(value, str) else value
    )


def _has_null(rows, columns):
    return any(row[name] is None for row in rows for name in columns)


def _has_duplicates(rows, columns):
    return len({tuple(row[name] for name in columns) for row in rows}) < len(rows)
