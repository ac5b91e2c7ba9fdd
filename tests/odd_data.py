"""Generate small random tables covering the edge cases the schemas allow. All names and values are synthetic.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. The data is skewed, with
one client accounting for a third of all rows.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from chairside.ingest.layouts import LAYOUTS, ContentType, Layout
from tests.support import days_ago, make_regular_client_sales, save_tables

CLIENTS = [f"client_{number:04d}" for number in (*range(1, 50), 9999, 10000)]
STYLISTS = [f"stylist_{number:04d}" for number in range(1, 6)]
ITEMS = [
    "Haircut",
    "CUT & Color",
    "Keratin",
    "Full highlight",
    "Consultation",
    "Color Consultation",
    'Up-do, "big"\n',
    "",
]
AMOUNTS = [0, 10.5, 19.99, 20, 40, 40, 60, 100.25, -12.5]
STATUSES = ["completed"] * 5 + [
    "cancelled",
    "no-show",
    "no-show",
    "booked",
    "booked",
    "NO SHOW",
    "deleted",
]

# Window boundaries and adjacent days, expressed as days before the reporting date.
BOUNDARY_DAY_OFFSETS = [
    -30,
    -1,
    0,
    1,
    29,
    30,
    55,
    56,
    60,
    89,
    90,
    91,
    356,
    362,
    364,
    365,
    366,
    455,
    730,
]

NAMES = [
    "Ana Lee",
    " ANA  lee",
    "ana\tlea",
    "Mary-Jo O'Neil",
    "Émile Ñu",
    "Walk In",
    "Walk In",
    "None",
    "nan",
    " ",
]
CELLS = {
    ContentType.TEXT: [
        "Services",
        "Services",
        "Service Add-on",
        "T1",
        "T2",
        " padded ",
        "",
    ],
    ContentType.COUNT: ["1", " +2 ", "-3", "1.0", "two", "٣", "99999999999999999999"],
    ContentType.MONEY: [
        "$1,234.56",
        "($12.00)",
        "-$12.00",
        " 45.5 ",
        "1.005",
        "-.5e1",
        "12d",
        "nan",
        "(-1)",
        "1e20",
        " ",
    ],
    ContentType.TIME: [
        "3/5/2026 12:07 am",
        "03/05/2026",
        " 2026-03-08 02:30:00",
        "2026-02-30",
        "13/1/2026",
        "--",
        "2026",
    ],
    ContentType.NAME: NAMES,
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write edge-case data for every table except the workbooks."""
    generator = _RandomDataGenerator(seed)
    sales = generator.repeated(
        [generator.sale() for _ in range(500)] + generator.regulars()
    )
    redelivered_sales = [
        {**line, "load_date": generator.load_date()}
        for line in generator.choices(sales, k=120)
    ]
    return save_tables(
        output_dir,
        raw_transactions=sales + redelivered_sales + redelivered_sales[:30],
        raw_customers=generator.repeated([generator.customer() for _ in range(50)]),
        raw_cancellations=generator.repeated(
            [generator.cancellation() for _ in range(150)]
        ),
        raw_services=generator.repeated([generator.service() for _ in range(8)]),
        identity_map=generator.identities(),
        appointments=[
            generator.appointment(appointment_id) for appointment_id in range(500)
        ],
        appointment_updates=generator.repeated(
            [
                {
                    "update_id": update_id,
                    **generator.appointment(generator.randrange(440, 530)),
                }
                for update_id in range(200)
            ]
        ),
        stylist_schedule=generator.repeated(
            [generator.working_hour() for _ in range(200)]
        ),
        outreach_contacts=generator.repeated(
            [
                {"client_id": generator.client(), "contacted_at": generator.time()}
                for _ in range(150)
            ]
        ),
        report_rows=generator.report_rows(),
    )


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.12 else self.choice(values)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def client(self):
        return CLIENTS[0] if self.random() < 1 / 3 else self.maybe(CLIENTS)

    def moment(self) -> datetime:
        day = days_ago(
            self.choice(BOUNDARY_DAY_OFFSETS)
            if self.random() < 0.5
            else self.randrange(0, 1000, 7)
        )
        return datetime(day.year, day.month, day.day) + timedelta(
            seconds=self.choice([0, 9000, 43200, 61200, 86399])
        )

    def time(self):
        return self.maybe([self.moment()])

    def load_date(self) -> str:
        return self.choice(["2025-09-01", "2026-06-15", "2026-07-01", "2026-08-01"])

    def sale(self) -> dict:
        amounts = {
            column: self.maybe(AMOUNTS)
            for column in ("price", "tax", "tip", "discount", "amount_paid")
        }
        return {
            "checkout_date": self.moment(),
            "transaction_id": self.maybe(["T1", "T2", "T3", "t1"]),
            "appointment_date": self.time(),
            "item": self.maybe(ITEMS),
            "transaction_type": self.maybe(
                ["Services", "Services", "Service Add-on", "services", "Refund"]
            ),
            "source": self.maybe(["Phone", "online", "Ü"]),
            "qty": self.maybe([1, 2]),
            "client_id": (
                self.client()
                if self.random() < 0.9
                else f"client_{self.randrange(200, 240):04d}"
            ),
            "stylist_id": self.maybe(STYLISTS),
            "load_date": self.load_date(),
            **amounts,
        }

    def regulars(self) -> list[dict]:
        return [
            line
            for number in range(100, 140)
            for line in make_regular_client_sales(
                f"client_{number:04d}",
                self.choices([6, 7, 20, 40, 120, 121], k=self.randint(1, 4)),
                self.choice([11, 30, 31, 61, 181, 364, 365]),
                price=self.maybe(AMOUNTS),
                stylist_id=self.maybe(STYLISTS),
            )
        ]

    def customer(self) -> dict:
        return {
            "client_id": self.client(),
            "customer_since": self.time(),
            "last_visit": self.time(),
            "gender": self.maybe(["Female", "female"]),
            "online_booking": self.maybe(["Allowed", ""]),
        }

    def cancellation(self) -> dict:
        return {
            "client_id": self.client(),
            "appointment_date": self.time(),
            "status": self.maybe(["cancelled", "no-show", "no-show", "Cancelled"]),
            "status_changed_date": self.time(),
            "service_name": self.maybe(ITEMS),
        }

    def service(self) -> dict:
        amounts = {
            column: self.maybe(AMOUNTS)
            for column in ("service_sales", "addon_sales", "avg_sale")
        }
        return {"service_name": self.maybe([*ITEMS, "Total"]), **amounts}

    def identities(self) -> list[dict]:
        pseudo_ids = [
            *CLIENTS[2:],
            *(f"client_{number:04d}" for number in range(100, 135)),
            "guest",
        ]
        random_names = {
            "".join(self.choices("abé-𠀀", k=self.randint(4, 6))) for _ in range(400)
        }
        name_keys = [
            "ana lee",
            "",
            *self.sample(sorted(random_names), len(pseudo_ids) - 2),
        ]
        self.shuffle(name_keys)
        clients = [
            {"entity": "client", "name_key": name_key, "pseudo_id": pseudo_id}
            for name_key, pseudo_id in zip(name_keys, pseudo_ids, strict=True)
        ]
        return [
            *clients,
            {
                "entity": "stylist",
                "name_key": 'jo "jj", o\'neil ',
                "pseudo_id": STYLISTS[1],
            },
        ]

    def appointment(self, appointment_id: int) -> dict:
        return {
            "appointment_id": appointment_id,
            "client_id": self.client(),
            "stylist_id": self.maybe(STYLISTS),
            "requested_stylist_id": self.maybe([*STYLISTS, "stylist_0099"]),
            "service_name": self.maybe(ITEMS),
            "status": self.maybe(STATUSES),
            "booked_at": self.time(),
            "start_at": self.time(),
            "duration_min": self.maybe([-5, 0, 1, 45, 60, 150, 1440, 1441]),
            "price": self.maybe(AMOUNTS),
            "updated_at": self.choice(["2026-07-01", "2026-08-02", "2026-08-03"]),
        }

    def working_hour(self) -> dict:
        return {
            "stylist_id": self.choice(STYLISTS[1:]),
            "iso_weekday": self.randint(0, 8),
            "hour_of_day": self.choice([0, 1, 2, 12, 17, 23, 24]),
            "available_min": self.maybe([-10, 0, 30, 60]),
        }

    def report_rows(self) -> list[dict]:
        files = [
            (f"{layout.file_prefix}{suffix}.xlsx", layout)
            for layout in LAYOUTS
            for suffix in ("_a", "_B", "_é", "", "_z")
        ]
        files += [
            ("transactionlist_a.xlsx", LAYOUTS[0]),
            ("Customers_a.XLSX", LAYOUTS[1]),
        ]
        return [
            {"file_name": file_name, "row_no": row_no, "cells": cells}
            for file_name, layout in files
            for row_no, cells in self.report(layout)
        ]

    def report(self, layout: Layout):
        columns = [*layout.fields, self.choice(layout.fields), None, None]
        self.shuffle(columns)
        headers = [
            field.heading if field else self.maybe(["Email", " "]) for field in columns
        ]
        if self.random() < 0.15:
            headers[0] = "Renamed"
        header_row = self.choice(
            [2, 5, 5, 14, 39, 40] if layout.header_row is None else [5, 5, 5, 5, 6]
        )
        yield 0, ["Customer: all", None, "Service: all"]
        yield header_row, headers
        for row_no in sorted(
            self.sample(range(header_row + 1, 90), self.choice([0, 30, 45]))
        ):
            cells = [self.cell(field) for field in columns]
            yield row_no, (
                cells if self.random() < 0.8 else cells[: self.randint(0, len(cells))]
            )

    def cell(self, field):
        if field and field.content is ContentType.TIME and self.random() < 0.6:
            return str(days_ago(self.randrange(200, 500, 25)))
        return self.maybe(CELLS[field.content if field else ContentType.TEXT])
