"""Generate small random datasets with every data quality issue the sources allow.

Any non-key column may be null, foreign keys may be orphaned, and timestamps tie and fall on month boundaries.
One order and one customer are hot keys with a third of the rows, and each fact table has one heavily duplicated row.
All names, numbers, addresses and corrupted lines are synthetic.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any

from closebook.functions.methods import KNOWN_METHODS
from closebook.sources.schemas import MONEY, ORDERS, SCHEMAS, TEXT, TIME
from tests.books import table

N_ORDERS, N_CUSTOMERS = 120, 60

# Month boundaries, cutoffs, a leap day, and a time in New York's daylight saving gap.
BASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2019-12-31 23:55",
        "2020-01-15",
        "2020-02-29 12:00",
        "2020-11-01 06:00",
        "2021-01-01",
        "2021-02-01",
        "2021-03-01",
        "2021-03-01 06:00",
        "2021-03-10",
        "2021-03-14 02:30",
        "2021-03-31",
        "2021-04-01",
        "2021-04-01 06:00",
        "2021-04-10",
    )
]
OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, -1e-6, 1.5, 300, 600, -600, 600.000001, 14_400)
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "100",
        "100",
        "100",
        "250.50",
        "0.01",
        "0",
        "-100",
        "-250.50",
        "5000",
        "26000",
    )
]
METHODS = [
    *KNOWN_METHODS,
    *["Cash On Delivery", "cash on delivery", "BONUS"] * 3,
    "Bkash ",
    "\tSsl",
    "Gift",
    "",
]
NAMES = [
    "Amara Quill",
    "amara quill ",
    "Amara Quil",
    "Amara\x00 Quill",
    "Bmara Quill",
    "Amara Quills",
    "Téo Varn",
    "Teo Varn",
    "রবিন খান",
    "রবিন খাম",
    "Ono \U0001f600 Pell",
    "Ono  Pell",
    "Ada",
    "Adb",
    "",
    " \n",
]
TEXTS = [
    "plain",
    "",
    " padded ",
    'a,"b"\\c',
    "line\nbreak\t\x00\x1f",
    "\x7f\u00a0kept",
    "বাংলা",
    "+007",
    "None",
]
MEDIA = [
    "App",
    "App",
    "web",
    "WEB",
    "b2b",
    "Bondhu",
    "Bondhu ",
    "bondhu-app",
    "E-Shop",
    "resource-app",
    "we\tb",
]
LOCATION_NAMES = ["North Quay", "north quay", "North Quay ", "Old Mill", "Nowhere"]


class RandomSampler(Random):
    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.08 else value

    def one_of(self, *values: Any) -> Any:
        return self.maybe(self.choice(values))

    def key(self, n_keys: int) -> int | None:
        """Return a nullable foreign key: the hot key about a third of the time, and occasionally an orphaned key."""
        return self.maybe(
            1 if self.random() < 1 / 3 else self.randint(1, n_keys + n_keys // 10)
        )

    def moment(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS) + self.choice(OFFSETS)

    def amount(self) -> Decimal | None:
        return self.one_of(
            *AMOUNTS, *(Decimal(self.randint(1, 90_000)) / 100 for _ in range(4))
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomSampler(seed)
    return {
        "payments": rng.with_repeats(
            [_make_payment(rng, row_id) for row_id in range(1, 801)]
        ),
        "orders": rng.with_repeats(
            [_make_order(rng, row_id) for row_id in range(1, N_ORDERS + 1)]
        ),
        "credit_logs": rng.with_repeats(
            [_make_credit_log(rng, row_id) for row_id in range(1, 501)]
        ),
        "changes": rng.with_repeats([_change(rng, row_id) for row_id in range(1, 151)]),
        "customers": [
            _make_customer(rng, row_id) for row_id in range(1, N_CUSTOMERS + 1)
        ],
        "profiles": [
            _make_profile(rng, row_id) for row_id in range(1, N_CUSTOMERS + 1)
        ],
        "lines": [
            {"line_id": row_id, "file_name": "dump.tsv", "line": _make_dump_line(rng)}
            for row_id in range(1, 301)
        ],
        "locations": table(
            "id name", (1, "North Quay"), (2, "NORTH QUAY"), (3, None), (4, "Old Mill")
        ),
        "units": table(
            "master_category_id sbu reported",
            (1, "Home", True),
            (2, "Home", True),
            (3, "Ca\tr", True),
            (4, "Shop", False),
        ),
        "rules": table(
            "rule_id division master_category_id service_category_id media_equals media_contains location_id",
            (10, "Business", None, None, "B2B", None, None),
            (20, "Shop", 4, None, "e-shop", None, None),
            (30, "Ho\nme", 1, None, None, None, None),
            (31, "Shadowed", 1, None, None, None, None),
            (40, "Referral", None, None, None, "BONDHU", None),
            (50, "North", None, None, None, None, 1),
            (51, "North", None, None, None, None, 2),
            (52, "Nameless", None, None, None, None, 3),
            (53, "Lost", None, None, None, None, 9),
            (60, "Maid", None, 655, None, None, None),
            (70, "Literal", None, None, None, "%", None),
        ),
    }


def _make_payment(rng: RandomSampler, payment_id: int) -> dict:
    paid_at = rng.moment()
    row = {
        "id": payment_id,
        "partner_order_id": rng.key(N_ORDERS),
        "created_at": rng.maybe(paid_at),
        "created_by_name": rng.one_of(*NAMES, *NAMES[:1] * 6),
        "transaction_type": rng.one_of("Debit", "Cre\x01dit"),
        "method": rng.one_of(*METHODS),
        "amount": rng.amount(),
        "recorded_at": rng.maybe(
            paid_at + timedelta(days=rng.choice([0, 0, 0, 2, 40, -3]))
        ),
    }
    hot_row_overrides = {
        "partner_order_id": 1,
        "created_at": "2021-03-10",
        "method": "Bonus",
        "amount": 100,
    }
    return row | hot_row_overrides if payment_id == 1 else row


def _make_order(rng: RandomSampler, order_id: int) -> dict:
    samplers_by_type = {
        TEXT: lambda: rng.one_of(*TEXTS),
        TIME: lambda: rng.maybe(rng.moment()),
        MONEY: rng.amount,
    }
    row = {
        field.name: samplers_by_type[field.dataType]()
        for field in SCHEMAS[ORDERS]
        if field.dataType in samplers_by_type
    }
    row |= {
        "id": order_id,
        "order_unique_id": rng.key(N_ORDERS // 2),
        "order_code": rng.one_of(f"D-{order_id}", f"D-\t{order_id}", "d-443541-154790"),
        "customer_id": rng.key(N_CUSTOMERS),
        "master_category_id": rng.one_of(1, 2, 3, 4, 5),
        "service_category_id": rng.one_of(562, 562, 655, 7),
        "service_id": rng.one_of("7", "7,8", "9", "12392", "3446,2392", "3446"),
        "order_media": rng.one_of(*MEDIA),
        "order_portal": rng.one_of("web", "Resource-App", "admin-portal"),
        "closed_date": rng.choice(
            [None, rng.moment(), rng.moment(), rng.moment(), rng.moment()]
        ),
        "sp_id": rng.key(30),
        "location": rng.one_of(*LOCATION_NAMES),
        "promo": rng.one_of("SPRING", " spring", "", "  ", "new\t"),
        "sp_cost": rng.one_of(0, 0, 900, 5100),
        "service_charge_percentage": rng.one_of(10, "12.5"),
    }
    hot_row_overrides = {
        "closed_date": "2021-03-10",
        "billed_amount": 300_000,
        "master_category_id": 1,
        "order_media": "App",
    }
    return row | hot_row_overrides if order_id == 1 else row


def _make_credit_log(rng: RandomSampler, log_id: int) -> dict:
    row = {
        "id": log_id,
        "user_id": rng.key(N_CUSTOMERS),
        "amount": rng.choice(
            [rng.amount(), rng.amount(), Decimal(-100), Decimal(-9000)]
        ),
        "reason": rng.one_of("cashback", "Cashback", "manual "),
        "note": (
            rng.one_of(*TEXTS) if log_id > 3 else "x" * 32_765 + "é" * log_id + "\n"
        ),
        "partner_order_id": rng.key(N_ORDERS),
        "valid_till": rng.choice([None, rng.moment(), rng.moment()]),
        "created_by_name": rng.one_of(*TEXTS),
        "created_at": rng.maybe(rng.moment()),
    }
    hot_row_overrides = {
        "user_id": 2,
        "created_at": datetime(2021, 3, 10),
        "amount": Decimal(100),
        "note": "again",
    }
    return row | hot_row_overrides if log_id == 1 else row


def _change(rng: RandomSampler, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "partner_order_id": rng.key(N_ORDERS) or 1,
        "op": rng.choice(["update", "update", "insert", "delete", "DELETE"]),
        "changed_at": datetime(2021, 4, 30, 23, 55)
        + timedelta(minutes=rng.randrange(10)),
        "status": rng.one_of("Closed", "closed", "Open", "deleted"),
        "master_category_id": rng.one_of(1, 3, 5),
        "closed_date": rng.maybe(rng.moment()),
        "billed_amount": rng.amount(),
        "revenue": rng.amount(),
    }


def _make_customer(rng: RandomSampler, customer_id: int) -> dict:
    referrer_id = rng.one_of(
        customer_id - 1,
        customer_id - 1,
        customer_id - 1,
        1,
        1,
        rng.randint(1, N_CUSTOMERS + 5),
    )
    referrer_overrides = {1: None, 20: 20, 40: 41, 41: 40}
    return {
        "id": customer_id,
        "profile_id": rng.key(N_CUSTOMERS),
        "referrer_id": referrer_overrides.get(customer_id, referrer_id),
    }


def _make_profile(rng: RandomSampler, profile_id: int) -> dict:
    mobile = f"55500000{rng.randrange(20):02}"
    email = f"p{rng.randrange(20)}@mail.example"
    return {
        "id": profile_id,
        "name": rng.one_of(*NAMES),
        "mobile": rng.one_of(
            mobile,
            f"+999 {mobile}",
            f"0{mobile[:4]}-{mobile[4:]}\r",
            mobile[1:],
            "N/A",
            "০" * 11,
        ),
        "email": rng.one_of(email, f" {email.upper()} ", f"{email}\t", "N/A", ""),
    }


def _make_dump_line(rng: RandomSampler) -> str:
    fields = [
        rng.choice([1, rng.randint(700, 900), rng.randint(700, 900)]),
        rng.key(N_ORDERS),
        rng.choice(
            [
                *[rng.moment().replace(microsecond=0)] * 20,
                "0001-01-01 00:00:00",
                "9999-12-31 23:59:59",
            ]
        ),
        rng.one_of("Amara Quill", "", " বাংলা ", '"quoted"'),
        "Debit",
        rng.one_of(*KNOWN_METHODS),
        rng.amount(),
    ]
    raw_fields = [r"\N" if field is None else str(field) for field in fields]
    if rng.random() < 0.4:
        raw_fields[rng.choice([0, 1, 2, 2, 6, 6])] = rng.choice(
            [
                "",
                r"\N",
                " 7",
                "7\n",
                "+7",
                "-7",
                "007",
                "1e3",
                "7.",
                ".7",
                "7.123",
                "১২",
                "a\tb",
                "9" * 19,
                "9" * 13,
                "2021-02-29 00:00:00",
                "2021-03-01 24:00:00",
                "2021-3-1 00:00:00",
                "2021-03-01T00:00:00",
                "0000-01-01 00:00:00",
                "1582-10-10 00:00:00",
            ]
        )
    return "\t".join(raw_fields)[: rng.choice([0, 12, *[None] * 30])] + rng.choice(
        [*[""] * 8, "\r", "\r\r"]
    )
