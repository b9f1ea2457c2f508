"""Generate a small snapshot of edge cases: nulls, ties, duplicates, boundary values and skewed keys.

All names, addresses and malformed lines are synthetic test data.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import PROFILE_HEADER, TRANSACTION_HEADER, create_arrow_table
from tillhouse import schemas

LONG_NOTE = "please ring twice and leave it by the door " * 12

CUSTOMER_IDS = ["1000"] * 12 + [
    "",
    " ",
    "0",
    "000",
    "7",
    "007",
    " 7 ",
    "x",
    "X",
    "é",
    "\U0001f600",
    "\uffee",
]
CUSTOMER_IDS += [str(number) for number in range(10, 25)]
FIRST_NAMES = [
    "Ann",
    "ann ",
    "Anne",
    "An",
    "Nan",
    "Änn",
    "ÄNN",
    "A",
    "\U0001f600nn",
    "Bob",
    "Rob",
    "",
    " ",
    '"Al"',
]
LAST_NAMES = ["Lee", "LEE", " lee", "Lee", "Ray", "Øst", "øST", "", LONG_NOTE]
EMAILS = [
    "null",
    "NULL",
    " null",
    "",
    "n/a",
    "a@b",
    "a@b..example",
    "a@@b.example",
    "é@b.example",
    "A+1@B.Example ",
]
CATEGORIES = ["Books"] * 8 + ["Toys"] * 4
CATEGORIES += [
    "books",
    "Books ",
    " Books -",
    "Boks",
    "Bookss",
    "Boosks",
    "Toy",
    "A & B",
    "Café",
    "",
    "!!",
    "本",
]
CATEGORIES += [
    "\tHome\u00a0",
    "Pet\u00a0Food",
    "\u2003Home\u3000",
    "\u200bHome",
    "a|b",
    LONG_NOTE,
    LONG_NOTE + "x",
]
AMOUNTS = [
    "0",
    "-0.0",
    "5",
    "5.0",
    "5.00",
    ".5",
    "5.",
    "+7.25",
    " 12.5 ",
    "1e3",
    "1000.01",
    "1E+6",
    "999.99",
    "2500",
]
BAD_AMOUNTS = [
    "",
    " ",
    "NaN",
    "inf",
    "12.5d",
    "1_000",
    "0x10",
    "\t5",
    "١٢",
    "1e",
    ".",
    "-0.01",
    "1000000.01",
    "1e999",
]
EDGE_CASE_DATES = [
    *[
        "",
        "x",
        "--",
        "a-b-c",
        "2024-03",
        "2024-03-01",
        "2024-3-1",
        "2024/03/01",
        "2024/3-1",
        "01-03-2024",
        "2024-9-1",
    ],
    *[
        "2024-02-30",
        "2023-02-29 10:00:00",
        "2024-02-29 23:59:59",
        "0000-01-01 00:00:00",
        "2024-03-01-7",
        "2024-03-1 ",
    ],
    *[
        "2024-03-01 24:00:00",
        "2024-03-01 10:60:00",
        "2024-03-01 10:00:60",
        "2024-03-01T10:00:00",
        "2024-3-1 1:2:3",
    ],
    *[
        " 2024-03-01 10:00:00",
        "2024-03-01 10:00:00 ",
        "2024-03-01 10:00:00.5",
        "2024-03-01 10:00",
        "٢٠٢٤-03-01",
    ],
    *[
        "1969-12-31 23:50:00",
        "1970-01-01 00:00:00",
        "31-02-2024",
        "01-03-2024T10:00:00",
        "2024-03-01x",
    ],
    *[
        "0001-01-02",
        "0001-01-02 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31",
        "9999-12-31 23:59:59",
    ],
]
MALFORMED_LINES = [
    "",
    " ",
    ",",
    ",,,",
    ",,,,",
    "# resent",
    "7,Ann,Lee",
    '"7","a,b"',
    '7,"a""b",c"d,e,f',
    '7,"a,b,c,d,e',
]


class _ShopDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(
        self, values: Sequence, edge_cases: Sequence = (), edge_case_rate: float = 0.25
    ):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def time(self) -> str:
        """Return a random timestamp near a session gap, window, month or year boundary."""
        days = self.pick(
            [-366, -61, -60, -1, 0, 0, 0, 1, 3, 6, 7, 30, 31, 122, 214, 300]
        )
        seconds = self.pick(
            [0, 0, 1, 120, 121, 899, 1800, 1801, 3540, 3600, 3601, 7199, 86399]
        )
        return str(datetime(2024, 3, 1) + timedelta(days, seconds))

    def transaction_id(self) -> str:
        return self.pick([f"t{self.random.randrange(260)}"], ["", "", "T1", " t1"])

    def profile(self) -> list[str]:
        customer_id = self.pick(CUSTOMER_IDS, [str(self.random.randrange(25, 90))], 0.5)
        email = self.pick(
            [f"user{self.random.randrange(300)}@mail.example"], EMAILS, 0.4
        )
        signup_date = self.pick([self.time()[:10]], EDGE_CASE_DATES, 0.2)
        return [
            customer_id,
            self.pick(FIRST_NAMES),
            self.pick(LAST_NAMES),
            email,
            signup_date,
        ]

    def line(self, feed: str) -> str:
        fields = self.profile()
        if feed == "transaction":
            timestamp = self.pick([self.time()], EDGE_CASE_DATES)
            amount = self.pick(AMOUNTS, BAD_AMOUNTS)
            fields = [
                self.transaction_id(),
                self.pick(CUSTOMER_IDS),
                timestamp,
                amount,
                self.pick(CATEGORIES),
            ]
        line = ",".join(fields)
        quoted = ",".join([fields[0], '"Lee, ""Jr"""', *fields[2:]])
        return self.pick(
            [line],
            [*MALFORMED_LINES, *[quoted, f"{line},", f"{line},extra,more"] * 4],
            0.15,
        )

    def file(self, feed: str) -> list[str]:
        header = PROFILE_HEADER if feed == "profile" else TRANSACTION_HEADER
        first, second, *rest = header.split(",")
        variants = [
            f"\ufeff{header}",
            header.upper().replace(",", " , "),
            f"{header},note",
            self.line(feed),
            "",
        ]
        variants += [
            ",".join([second, first, *rest]),
            ",".join([first, "renamed", *rest]),
            f"note,{header}",
        ]
        body = [self.line(feed) for _ in range(self.pick([0, 1, 2, 5, 20, 60]))]
        return self.pick(
            [
                [
                    self.pick([header], variants, 0.6),
                    *body,
                    *body[:2],
                    *self.pick([[], [header]]),
                ]
            ],
            [[]],
            0.1,
        )

    def arrival(self) -> datetime:
        return datetime(2024, 3, 1) + timedelta(
            self.pick([0, 1, 3, 3, 4, 9, 40]), 0, self.pick([0, 0, 1, 999_999])
        )

    def source_objects(self) -> list[tuple]:
        objects = []
        for i in range(40):
            feed = self.pick(["profile", "transaction"])
            newline = self.pick(["\n", "\r\n"])
            content = newline.join(self.file(feed)) + self.pick(
                ["", newline, newline * 2]
            )
            name = self.pick([f"new/{i}.csv"], [f"landed/{i}.csv", f"Landed/{i}.csv"])
            duplicates = [obj[-1] for obj in objects[:4]]
            objects.append(
                (
                    name,
                    self.pick([feed], [None], 0.1),
                    self.arrival(),
                    self.pick([content], duplicates),
                )
            )
        return objects

    def raw_zone(self) -> dict[str, list[tuple]]:
        tables = {"raw_files": [], "profile_lines": [], "transaction_lines": []}
        for file_id in range(70):
            feed, landed_at = (
                self.pick(["profile", "transaction", "transaction"]),
                self.arrival(),
            )
            if file_id % 10:
                tables["raw_files"].append(
                    (file_id, f"landed/{file_id}.csv", feed, landed_at)
                )
            numbered_lines = enumerate(self.file(feed), start=1)
            tables[f"{feed}_lines"] += [
                (file_id, line_no, landed_at, line) for line_no, line in numbered_lines
            ]
        return tables

    def stored_profiles(self) -> list[tuple]:
        profiles = []
        for _ in range(220):
            customer_id, *details, signup_date = self.profile()
            details = [self.pick([value], [None], 0.1) for value in details]
            profiles.append(
                (customer_id, *details, signup_date, *f"{signup_date}--".split("-")[:3])
            )
        return profiles + profiles[:30] + profiles[:5]

    def stored_transactions(self) -> list[tuple]:
        transactions = []
        for i in range(130, 1100):
            timestamp = self.pick([self.time()], [None, *EDGE_CASE_DATES], 0.2)
            date_parts = (
                [*timestamp.split(" ")[0].split("-"), None, None][:3]
                if timestamp
                else [None] * 3
            )
            random_amount = round(self.random.lognormvariate(3, 1.5), 2)
            amount = self.pick(
                [random_amount, random_amount, 400.0, 0.1],
                [0.0, 0.125, 2.675, 1000.0, 1000.01, 1e6],
                0.15,
            )
            customer_id = self.pick(CUSTOMER_IDS, [None, "0010", "99"], 0.1)
            category = self.pick(CATEGORIES, [None], 0.1)
            transactions.append(
                (
                    f"t{i}",
                    customer_id,
                    timestamp,
                    amount,
                    category,
                    amount > 1000,
                    *date_parts,
                )
            )
        repeated_fields = (
            "1000",
            "2024-03-01 00:02:00",
            400.0,
            "Books",
            False,
            "2024",
            "03",
            "01",
        )
        return transactions + [(f"stuck{i}", *repeated_fields) for i in range(250)]


def write_snapshot(directory: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each snapshot table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _ShopDataGenerator(seed)
    return {
        "source_objects": generator.source_objects(),
        **generator.raw_zone(),
        "stored_profiles": generator.stored_profiles(),
        "stored_transactions": generator.stored_transactions(),
    }
