"""Small tables sampled from edge-case value pools, so nulls, ties and duplicates are common.

All values, including the malformed ones, are synthetic test data.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import NAN, write_tables
from tillroll import schemas

_CALENDAR = (
    "java.util.GregorianCalendar[WEEK_OF_YEAR=9,YEAR={},MONTH={},DAY_OF_MONTH={}]"
)

# Column name -> (typical values, edge-case values that are occasionally sampled instead).
_VALUE_POOLS = {
    "transaction_id": (range(150), [None, -1, 2**63 - 1]),
    "customer_name": (
        ["ada vale", "BO  REED"],
        [None, "", " émile d'or ", "\tCy\xa0lee"],
    ),
    "email": (
        [f"buyer{i}@example.com" for i in range(8)],
        [
            None,
            "",
            "  ",
            "Not Provided",
            " BUYER1@Example.com ",
            "buyer1@example.com\t",
        ],
    ),
    "phone": ([None], ["", "NOT PROVIDED", *(f"55501{i:02}" for i in range(40))]),
    "city": (
        ["Northby", "southby ", "ÖSTBY"],
        [None, "", " ", "Nortby", "Norby", "Ostby", "X"],
    ),
    "product_id": (range(1, 7), [None, -5, 7, 99]),
    "product_name": (
        ["lamp", "Desk Lamp", " SOFA", "Ångel Fan"],
        [None, "", "Zed", "éclair"],
    ),
    "category": (
        ["Elec", "furn", "HOME", "Toys"],
        [None, "", "Elec.", " electronics", "unknown"],
    ),
    "price": (
        [10.0, 20.0, 2.01],
        [None, NAN, 0.0, -3.5, 0.004, 1000.0, 1e14, float("inf")],
    ),
    "quantity": ([1, 2, 3, -1], [None, 0, -4, 10**9 - 1, 10**9]),
    "discount": (
        [0.0, 0.1, 0.5],
        [None, NAN, 1.0, 1.5, -0.2, 0.1 + 0.2, 0.3, 0.99995, 1000.0],
    ),
    "payment_method": (["UPI", "e-WALLET"], [None, "", " cash"]),
    "sales_channel": (["online", "OFFLINE"], [None, "", "Phone"]),
    "transaction_date": (
        [
            "2024-01-15",
            "04/02/2024",
            "25-01-2023",
            "12-31-2023",
            _CALENDAR.format(2024, 9, 9),
        ],
        [
            None,
            "",
            "soon",
            "1-5-2024",
            "02-30-2024",
            "29/02/2024",
            _CALENDAR.format(2023, 12, 1),
        ],
    ),
    "remarks": (
        [None],
        ["", 'said "no", twice', "c:\\new\\", "two\nlines", "\\N", " – "],
    ),
}


def write_edge_case_tables(data_dir: Path) -> str:
    """Write deterministic edge-case tables and return their directory."""
    rng = Random(7)

    def sample_row(*columns: str) -> dict:
        return {
            name: rng.choice(_VALUE_POOLS[name][rng.random() < 0.12])
            for name in columns
        }

    sales = [sample_row(*schemas.TRANSACTION) for _ in range(700)] + [
        dict.fromkeys(schemas.TRANSACTION)
    ]
    sales += [row | {"city": (row["city"] or "").upper()} for row in sales[:40]]
    incremental_sales = [sample_row(*schemas.TRANSACTION) for _ in range(200)] + sales[
        :50
    ]

    def generate_arrival(arrival_id: int) -> dict:
        sent_at = datetime(2024, 1, 15) + timedelta(minutes=30 * rng.randrange(120))
        delay = timedelta(seconds=rng.choice([0, 0.5, -0.5, 45, 86_400 * 20]))
        return rng.choice(incremental_sales) | {
            "arrival_id": arrival_id,
            "arrived_at": sent_at + delay,
            "sent_at": rng.choice(
                [sent_at] * 4 + [sent_at + timedelta(microseconds=1), None]
            ),
            "source_system": rng.choice([schemas.FEED_A, schemas.FEED_B]),
        }

    def generate_update(update_id: int) -> dict:
        return sample_row("product_name", "category", "price") | {
            "update_id": update_id,
            "effective_date": date(2024, 1, 15)
            + timedelta(days=39 * rng.randrange(-4, 5)),
            "product_id": rng.choice([1, 2, 3, 4, 8]),
            "is_removed": rng.random() < 0.2,
        }

    updates = [generate_update(i) for i in range(40)]
    catalog_ids = [1, 1, 2, 3, 3, 3, 5, 5, 6, 7, 50, None, None]
    return write_tables(
        data_dir,
        txn_feed_a=rng.choices(sales, k=700),
        txn_feed_b=rng.choices(sales, k=500) + sales[-40:],
        product_catalog=[
            sample_row(*schemas.PRODUCT) | {"product_id": key} for key in catalog_ids
        ],
        product_updates=updates + updates[:5],
        txn_arrivals=[generate_arrival(i) for i in range(500)],
        city_directory=[
            ("Northby", "Coast", "Norland", 60.0, 5.0),
            ("Southby", "Coast", "Norland", None, None),
            ("Östby", None, "Norland", 59.0, 9.0),
            ("Ostby", "Coast", None, 1.0, 2.0),
            ("Farby", "Hills", "Norland", 0.0, 0.0),
        ],
    )
