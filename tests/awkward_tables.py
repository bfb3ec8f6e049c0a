"""Small edge-case tables with ties, nulls, orphan keys, duplicates and malformed text.

All people, products and corrupted values here are synthetic. Values are sampled from short lists
so that they collide often.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse import schemas
from tests.support import customer, line, product

CUSTOMER_NAMES = ["Ada", "ADA", " Ada ", "Zoë", "zoë", "Икар", "Bo\t", '"Cy']
CITIES = ["Rome", "rome", "Rome ", "Lyon", "", None]
COUNTRIES = ["Italy", "italy", " usa ", "United States", "U.S.A.", "France", "", None]
NUMBERS = [None, -1, 0, 7, -20]
PRODUCT_NAMES = ["Lamp", "lamp", "Lamp ", "Desk|Oak", "Écran", "Zip"]
CATEGORIES = ["Furniture", "furniture", " Technology", "Toys", ""]
SUB_CATEGORIES = ["Desks", "Lights", "Lights ", "Rugs", "Safes"]
DATES = ["3/2/2025", "03/02/2025", " 29/2/2024 ", "31/12/1999"]
AMOUNTS = ["20", "20,00", "-20", "0", "10.5", "1,005", " 11,05 ", "-0,125", "007,5"]
UNPARSEABLE_DATES = ["31/02/2025", "2025-02-03", "3/2/25", "", "3/2/2025\t", "1/1/0000"]
UNPARSEABLE_AMOUNTS = [
    "1.234,56",
    "",
    "+5",
    "1e3",
    ",5",
    "5,",
    "n/a",
    "9999999,995",
    "٣",
    "5\n",
]
MALFORMED_FIELDS = ["+7", " 7", "7.0", "9" * 19, "x" * 201, "a;b"]

DELIVERY_NUMBERS = [1, 2, 3, 5, 8]
NUM_DIMENSION_MEMBERS = 12


def generate_edge_case_tables(seed):
    """Generate every table in a data directory, as lists of rows keyed by table name."""
    rng = random.Random(seed)
    return (
        _generate_star_schema(rng)
        | _generate_backlog(rng)
        | {"file_lines": _generate_file_lines(rng)}
        | _generate_audit_tables(rng)
    )


def _generate_star_schema(rng):
    member_ids = range(1, NUM_DIMENSION_MEMBERS + 1)
    customers = [
        customer(key * 2, **_generate_customer(rng, key)) for key in member_ids
    ]
    products = [product(key * 2, **_generate_product(rng, key)) for key in member_ids]
    customers.append(customer(90, "Norway"))
    products.append(product(90, "Unsold"))
    # Keys 1 and 3 are orphans: they match no dimension row.
    foreign_keys = [1, 3, 2, 2, 2, *(key * 2 for key in member_ids)]
    order_line_keys = {
        (rng.randint(1, 30), rng.choice(foreign_keys)) for _ in range(130)
    }
    order_dates = [
        date(2020, 12, 31),
        date(2021, 1, 1),
        date(2021, 3, 9),
        date(2022, 1, 31),
    ]
    order_lines = [
        line(
            order_id,
            rng.choice(foreign_keys),
            product_key,
            on=rng.choice([*order_dates, date(2024, 2, 29)]),
            days=rng.choice([None, -4, -3, 0, 3, 4]),
            quantity=rng.choice([-2, 0, 1, 2]),
            gross_sales=rng.choice(["0", "8", "8", "2.01"]),
            net_sales=rng.choice(["0", "-0.01", "1.15"]),
            discount=rng.choice(["0", "0.15"]),
            profit=rng.choice(["-1", "0.01", "1"]),
        )
        for order_id, product_key in sorted(order_line_keys)
    ]
    return {
        "dim_customers": customers,
        "dim_products": products,
        "fact_orders": order_lines,
    }


def _generate_customer(rng, customer_id):
    value_pools = [CUSTOMER_NAMES, CUSTOMER_NAMES, NUMBERS, CITIES, COUNTRIES, NUMBERS]
    return dict(
        zip(schemas.CUSTOMERS.names, [customer_id, *map(rng.choice, value_pools)])
    )


def _generate_product(rng, product_id):
    value_pools = [PRODUCT_NAMES, CATEGORIES, SUB_CATEGORIES]
    return dict(
        zip(schemas.PRODUCTS.names, [product_id, *map(rng.choice, value_pools)])
    )


def _generate_order(rng, order_id, product_id):
    values = [
        rng.choice(DATES),
        rng.choice([*DATES, None]),
        rng.choice(AMOUNTS),
        [-2, 1, 2, 3, 11][(order_id + product_id) % 5],
        rng.choice(["0", "0,125", "0,5"]),
        rng.choice(AMOUNTS),
        rng.choice([*AMOUNTS, None]),
    ]
    customer_id = order_id % (product_id + 2) + 1
    return dict(zip(schemas.ORDERS.names, [order_id, customer_id, product_id, *values]))


def _generate_deliveries(rng):
    """Yield ``entity, delivery_no, rows``. About a third of the deliveries contain defects."""
    dimensions = {
        "customers": ({}, _generate_customer),
        "products": ({}, _generate_product),
    }
    for delivery_no in DELIVERY_NUMBERS:
        member_ids = range(1, NUM_DIMENSION_MEMBERS + delivery_no)
        rows_by_entity = {}
        for entity, (snapshot, generate_row) in dimensions.items():
            for member_id in member_ids:
                new_row = generate_row(rng, member_id)
                column = rng.choice(list(new_row))
                snapshot[member_id] = snapshot.get(member_id, new_row) | {
                    column: new_row[column]
                }
            rows_by_entity[entity] = [
                dict(row) for row in snapshot.values() if rng.random() < 0.95
            ]
        line_keys = {
            (rng.randint(25, 30 + delivery_no), rng.choice(member_ids))
            for _ in range(25)
        }
        rows_by_entity["orders"] = [
            _generate_order(rng, *key) for key in sorted(line_keys)
        ]
        for entity, rows in rows_by_entity.items():
            if rng.random() < 0.35:
                for _ in range(rng.choice([1, 1, 6])):
                    _inject_defect(rng, rows)
            if rng.random() < 0.93:
                yield entity, delivery_no, rows


def _inject_defect(rng, rows):
    target, other = rng.choice(rows), rng.choice(rows)
    key, *columns = target
    defects = ["copy", "rival", "null", "null"] + ["date", "amount", "stranger"] * (
        "sales" in target
    )
    match rng.choice(defects):
        case "copy":
            rows.append(dict(target))
        case "rival":
            key_values = {
                name: target[name] for name in (key, "product_id") if name in other
            }
            rows.append(other | key_values)
        case "null":
            target[rng.choice([key, *columns])] = None
        case "date":
            target["shipping_date"] = rng.choice(UNPARSEABLE_DATES)
        case "amount":
            target[rng.choice(["sales", "unit_price"])] = rng.choice(
                UNPARSEABLE_AMOUNTS
            )
        case "stranger":
            target[rng.choice(["customer_id", "product_id"])] = 77


def _generate_backlog(rng):
    tables = {name: [] for name in schemas.BACKLOG}
    for entity, delivery_no, rows in _generate_deliveries(rng):
        tables[f"raw_{entity}"] += [row | {"delivery_no": delivery_no} for row in rows]
    # Append a delivery with every type of defect, then one where every row fails type conversion.
    for rows in tables.values():
        corrupted_rows = [dict(row) for row in rows[-40:]]
        for _ in range(35):
            _inject_defect(rng, corrupted_rows)
        rows += [row | {"delivery_no": 9} for row in corrupted_rows]
    tables["raw_orders"].append(
        _generate_order(rng, 1, 1) | {"sales": "?", "delivery_no": 10}
    )
    return tables


def _generate_file_lines(rng):
    file_lines = []
    for entity, delivery_no, rows in _generate_deliveries(rng):
        records = [
            ["" if v is None else str(v).strip("\n") for v in row.values()]
            for row in rows
        ]
        if rng.random() < 0.2:
            for bad_value in rng.sample(MALFORMED_FIELDS, 3):
                rng.choice(records)[rng.choice([0, -1])] = bad_value
            records.append(rng.choice([[], [" "], schemas.BRONZE[entity].names]))
        split_index = rng.randint(0, len(records))
        for part, part_records in enumerate(
            [records[:split_index], records[split_index:]]
        ):
            header = rng.choice([schemas.BRONZE[entity].names, [], records[0]])
            file_lines += [
                (
                    f"{entity} {delivery_no}-{part}.csv",
                    line_no,
                    entity,
                    delivery_no,
                    ";".join(record),
                )
                for line_no, record in enumerate([header, *part_records], start=1)
            ]
    # Append a delivery with no loadable rows, then one with every type of malformed line.
    file_lines.append(("notes.txt", 2, "notes", 4, "not;a;table"))
    for entity, schema in schemas.BRONZE.items():
        padding = ";" * (len(schema) - 1)
        texts = [
            text
            for value in MALFORMED_FIELDS
            for text in (value + padding, padding + value)
        ]
        file_lines += [
            (f"{entity} 6.csv", n, entity, 6, text) for n, text in enumerate(texts, 2)
        ]
    return file_lines


def _generate_audit_tables(rng):
    def random_timestamp():
        hours = rng.choice([-2.5, 0, 21.5, 900, 2000])
        return datetime(2024, 3, 31, 2, 30) + timedelta(hours=hours)

    def random_job_id():
        return rng.randint(1, 9)

    jobs = [
        (
            key,
            "run",
            "GOLD",
            random_timestamp(),
            None,
            rng.choice([None, 5]),
            rng.choice(statuses),
        )
        for key, statuses in enumerate(
            [["SUCCESSFUL"], [*schemas.JOB_STATUSES, "done"]] * 4, 3
        )
    ]
    steps = [
        (
            key,
            random_job_id(),
            "load",
            "FULL",
            rng.choice(["gold", "Gold"]),
            rng.choice(["a", "b"]),
            random_timestamp(),
        )
        + (rng.choice([None, random_timestamp()]), rng.choice([None, 0, 1, 9]))
        + (
            rng.choice([*schemas.STEP_STATUSES, "FAILED", "SUCCESSFUL", "failed"]),
            "path",
        )
        + (None, None, 0, 0, rng.randint(0, 9), rng.choice([None, 0, 2, -1]))
        for key in range(1, 70)
    ]
    checks = [
        (
            key,
            random_job_id(),
            rng.choice([1, 2, 3, 99]),
            random_timestamp(),
            "silver",
            "a",
            rng.choice("Bab"),
        )
        + (rng.choice([0, 0, 3]), rng.choice([0, 1]), rng.choice(["PASSED", "FAILED"]))
        for key in range(1, 30)
    ]
    step_errors = [
        (
            key,
            random_job_id(),
            rng.choice([1, 2, 4, 99]),
            rng.choice([None, random_timestamp()]),
            "FAILED",
            "load",
        )
        + (7101, "two\nlines", 1)
        for key in range(1, 12)
    ]
    job_errors = [
        (key, random_job_id(), random_timestamp(), "FAILED", "run", "lost")
        for key in range(1, 5)
    ]
    return dict(zip(schemas.AUDIT, [jobs, steps, checks, step_errors, job_errors]))
