"""A small synthetic shop dataset with nulls, ties, duplicates, orphaned foreign keys and extreme values."""

import datetime
import random

BIG_ID = 2**63 - 1

_NAMES = [
    None,
    "",
    " ",
    "Ana Lund",
    "ANA LUND\t",
    "\xa0ana lund",
    "Ana Lunde",
    "Anna Lunde",
    "mary-jane o'BRIEN jr.",
]
_NAMES += [
    "Éva Kovács",
    "Eva Kovacs",
    "Иван Петров",
    "иван петрова",
    "Maria Testa",
    "Bo",
    "Al",
    'Jo "J", Li\r\nnote',
]
_EMAILS = [
    None,
    None,
    "",
    "\t",
    "noreply@shop.example",
    "TEST@mail.example",
    " Ana@Mail.example",
    "ana@mail.example",
]
_EMAILS += [f"user{number}@mail.example" for number in range(12)]
_CITIES = [None, "", "Oslo", " oslo", "Köln", "null"]
_DATE_TEXTS = [
    None,
    "",
    "2021-03-09",
    "2021-3-9",
    "march 9, 2021",
    "MAY 01, 2020",
    "Mar 9, 2021",
    "3/9/2021",
    "3/7/19",
]
_DATE_TEXTS += [
    "09-Mar-2021",
    "9-March-2021",
    "02/30/2021",
    "25/01/2021",
    " 2021-03-09",
    "2021-03-09\n",
    "0000-01-01",
]
_DATE_TEXTS += ["1500-02-28", "2/29/2020", "2/29/2021", "12021-03-09"]
_STATUSES = ["completed"] * 12 + [
    "Completed",
    "completed ",
    "pending",
    "cancelled",
    None,
]
_CATEGORIES = ["Toys", "Toys", "toys", "Büro", 'a "b", c\n', "", None]
_TEXTS = [
    None,
    "",
    " ",
    "null",
    "N/A",
    'Good, "very" good\\',
    "bad\r\nBAD\nbad\r",
    "don't re-use 2nd 😀 Ёж",
    "good box",
]
_FEEDS = [
    (
        "legacy",
        "Customer Name,EMAIL_ADDR,Signup_Dt,Home City,Marketing Segment\nAna,ana@mail.example,1/1/2030,NA,\nx\n",
    ),
    ("legacy", None),
    ("legacy", ""),
    (
        "catalog",
        'dept,SKU,item_name,list_price_usd,supplier_cost,in_stock_units\r\nToys,1,"a,b",1.5,2.005,x\r\n,,,,,\r\n',
    ),
    ("catalog", "SKU,SKU\n1,2"),
    ("other", "a\n1"),
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [*range(-2, 38), BIG_ID]
    product_ids = [*range(-1, 22), BIG_ID]
    order_ids = [*range(400), BIG_ID]

    def random_foreign_key(ids):
        return choice([None, 777_000] + ids * (40 // len(ids) + 1))

    def random_date():
        date = datetime.date(2022, 9, 1) + datetime.timedelta(rng.randrange(870))
        return None if rng.random() < 0.05 or date.month == 6 else date

    def random_timestamp():
        date = random_date()
        return date and f"{date} {choice(['00:00:00', '02:30:00', '23:59:59.999999'])}"

    def random_order():
        return (
            random_foreign_key(customer_ids),
            random_date(),
            choice(_STATUSES),
            choice(["card", "Card", "cash", None]),
        )

    def random_price():
        return choice(
            ["10.00"] * 6
            + ["0.01", "19.99", "33.35", "0.00", "-5.00", "99999.99", None]
        )

    def random_order_item():
        quantity = choice([1] * 8 + [2, 3, 40, 0, -1, -2, None])
        discount = choice(
            ["0.00"] * 5 + ["0.15", "0.50", "1.00", "1.50", "-0.10", None]
        )
        return (
            random_foreign_key(order_ids),
            random_foreign_key(product_ids),
            quantity,
            random_price(),
            discount,
        )

    order_items = [random_order_item() for _ in range(900)]
    order_items += [
        (order_id, product_id, 1, "10.00", "0.00")
        for order_id in range(45)
        for product_id in range(5)
    ]
    order_items += [choice(order_items) for _ in range(80)] + [(None,) * 5] * 2
    updates = [
        (
            update_id,
            rng.randrange(380, 420),
            f"2025-01-0{rng.randint(1, 3)} 00:00:00",
            rng.random() < 0.2,
            *random_order(),
        )
        for update_id in range(90)
    ]
    return {
        "customers": [
            (
                key,
                choice(_NAMES),
                choice(_EMAILS),
                random_date(),
                choice(_CITIES),
                choice(["Norway"] * 12 + ["Émirats", "", None]),
            )
            + (choice([None, 0, 30, 31, 45, 999]), choice(["F", "f", "M", None]))
            for key in customer_ids
        ],
        "products": [
            (
                key,
                choice(_NAMES),
                choice(_CATEGORIES),
                None,
                random_price(),
                random_price(),
            )
            for key in product_ids
        ],
        "shop_orders": [(key, *random_order()) for key in order_ids],
        "order_items": [
            (key, *item)
            for key, item in zip(
                rng.sample(range(10**6), len(order_items)), order_items
            )
        ],
        "reviews": [
            (
                key,
                random_foreign_key(product_ids),
                random_foreign_key(customer_ids),
                choice([None, 0, 1, 3, 4, 5, 5, 10]),
                random_date(),
                choice(_TEXTS),
            )
            for key in range(-5, 600)
        ],
        "web_sessions": [
            (
                key,
                random_foreign_key(customer_ids),
                random_timestamp(),
                choice(["mobile", "Mobile", "desktop", None]),
            )
            + (
                choice([None, "nan", 0.005, 1.5, 4000.25]),
                choice([None, 1, 7, 2**31 - 1]),
            )
            for key in range(1500)
        ],
        "legacy_customers": [(None,) * 5] * 2
        + [
            (
                choice(_NAMES),
                choice(_EMAILS),
                choice(_DATE_TEXTS),
                choice(_CITIES),
                choice([None, "vip"]),
            )
            for _ in range(250)
        ],
        "supplier_catalog": [(None,) * 6] * 2
        + [
            (
                random_foreign_key(product_ids),
                choice(_NAMES),
                "Toys",
                choice([None, "nan", 1.23456]),
                random_price(),
                choice([None, -1, 0, 3, 9, 50]),
            )
            for _ in range(30)
        ],
        "order_updates": updates + updates[::7],
        "feed_files": [
            (key, feed, "2025-01-05 10:00:00", content)
            for key, (feed, content) in enumerate(_FEEDS)
        ],
    }
