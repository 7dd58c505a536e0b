"""Generate small test tables with many nulls, ties, duplicates and edge-case strings.

All values, including the deliberately corrupted text and files, are synthetic.
"""

from datetime import datetime, timedelta
from random import Random

from feeledger.schemas import SHEET_HEADINGS
from tests.builders import CUSTOMERS, FEES
from tests.spreadsheets import build_workbook

# 30 minutes before the DST spring-forward transition in the test time zone.
START_TIME = datetime(2024, 3, 10, 1, 30)

REFERENCES = [
    "PO-1001",
    "PO-1002",
    "PO-10011",
    "PO-101",
    "po-1001",
    "PO-100📦",
    " 00123 ",
    "NA",
]
BLANKS = [
    None,
    "",
    " ",
    "\t\n",
    "\x1f",
    "\x85",
    "\u00a0\u3000",
    "\u2028",
    "\u200b",
    "\ufeff",
]
NOTES = [
    None,
    "",
    "fragile",
    "=1+1",
    "<&>]]>",
    " a\r\nb ",
    "\x00\x0b_x000D_",
    "_x0041\x01",
    "割れ物",
]
FILE_NAMES = [
    "scan.pdf",
    "SCAN.PDF",
    "_scan.pdf",
    ".hidden",
    "50% +#[1].gz",
    "reçu:été",
    "",
]
LINKS = [None, "", "", "uploads/a.pdf", "uploads/b.pdf", "PO-1001"]
BAD_IDS = [
    None,
    "",
    "WO000041",
    "WO-",
    "WO--5",
    "WO-1.5",
    "X-7-9",
    "WO- +12 ",
    "WO-000003\n",
]
BAD_FEES = [
    ("Receiving", "Carton"),
    ("Shipping", "carton"),
    ("Shipping", "étiquete"),
    ("Shipping", "Retired Fee"),
    ("Shipping", ""),
    ("Shipping", None),
    ("Yard", "Forklift"),
    (None, "Unload"),
    (None, None),
]


class EdgeCaseGenerator:
    """Sample mostly valid values from low-cardinality sets so that ties and matches are common."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def pick(self, values: list, edge_cases: list = (), edge_case_rate: float = 0.08):
        return self.random.choice(
            edge_cases
            if edge_cases and self.random.random() < edge_case_rate
            else values
        )

    def time(self) -> datetime:
        return START_TIME + timedelta(
            days=self.pick([0, 0, 0, 1, 2], [-40]),
            minutes=self.pick([0, 29, 30, 60, 61, 90, 240]),
            microseconds=self.pick([0, 0, 1, 999_999]),
        )

    def header(self) -> dict:
        return {
            "customer": self.pick(CUSTOMERS, [None, "", "ace100", "ACE100 "]),
            "reference_number": self.pick(REFERENCES, BLANKS, 0.2),
            "carrier_type": self.pick(["SPD", "LTL"], [None, "", "spd", "AIR"]),
            "notes": self.pick(NOTES),
            "file_link": self.pick(LINKS),
        }

    def fee(self) -> dict:
        department, fee_type = self.pick(FEES, BAD_FEES)
        quantity = self.pick([1, 1, 2, 3], [None, 0, -4, 40, 2**53 + 1])
        return {"department": department, "fee_type": fee_type, "quantity": quantity}

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Add duplicates and shuffle the rows to simulate out-of-order, at-least-once delivery."""
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        self.random.shuffle(with_duplicates)
        return with_duplicates

    def submissions(self) -> list[dict]:
        timestamps = [
            {"submitted_at": self.time(), "arrived_at": self.time()} for _ in range(80)
        ]
        rows = [
            {"submission_id": n} | ts_fields | self.header()
            for n, ts_fields in enumerate(timestamps, -3)
        ]
        return self.delivered(rows)

    def fee_lines(self) -> list[dict]:
        rows = [
            {"submission_id": submission_id, "add_seq": add_seq} | self.fee()
            for submission_id in range(-3, 85)
            for add_seq in self.random.sample(
                range(-2, 12), self.pick([0, 1, 2, 2, 3, 5])
            )
        ]
        return self.delivered(rows)

    def uploads(self) -> list[dict]:
        return [
            {
                "upload_id": upload_id,
                "submission_id": self.pick(list(range(30)), [None, 999], 0.2),
                "uploaded_at": self.time(),
                "file_name": self.pick(FILE_NAMES),
                "content": self.pick([b"", b"\x00", b"one", b"\xff\xfetwo"]),
            }
            for upload_id in self.random.sample(range(200), 80)
        ]

    def basket(self, department: str) -> list | None:
        valid_lines = [
            {"fee_type": fee, "quantity": 2}
            for fee_dept, fee in FEES
            if fee_dept == department
        ]
        lines = [
            self.pick(valid_lines, [None, self.fee()], 0.05)
            for _ in range(self.pick([0, 1, 3]))
        ]
        return self.pick([lines], [None], 0.2)

    def basket_orders(self) -> list[dict]:
        rows = [
            {"submission_id": submission_id, "submitted_at": self.time()}
            | self.header()
            | {
                f"{department.lower()}_fees": self.basket(department)
                for department, _ in FEES
            }
            for submission_id in range(50)
        ]
        return self.delivered(rows)

    def form_events(self) -> list[dict]:
        actions = ["set_header", "add_fee", "add_fee", "submit"]
        rows = [
            {
                "event_seq": event_seq,
                "session_id": self.pick([7, 7, 7, 1, 2, -3], list(range(10, 30))),
                "event_ts": self.time(),
                "arrived_at": self.time(),
                "action": self.pick(actions, [None, "Submit", "undo"], 0.04),
            }
            | {
                field: self.pick([value, None])
                for field, value in self.header().items()
            }
            | self.fee()
            for event_seq in self.random.sample(range(-50, 5000), 500)
        ]
        return self.delivered(rows)

    def ledger(self) -> list[dict]:
        rows, order_number = [], 999_950
        for _ in range(150):
            order_number += self.pick([1], [0, 3, -5], 0.15)
            order = self.header() | {
                "work_order_id": self.pick(
                    [f"WO-{order_number:06d}"], [*BAD_IDS, f"WO-{2**63}"]
                ),
                "ts": self.pick([self.time().replace(microsecond=0)], [None]),
                "batch_id": self.pick([-1, 0, 2, 9, 10]),
            }
            rows += [order | self.fee() for _ in range(self.pick([1, 1, 2, 4]))]
            if self.random.random() < 0.96:
                rows.append(
                    order
                    | {"department": "Shipping", "fee_type": "Tape", "quantity": 1}
                )
        rows.append(rows[0] | {"work_order_id": "X-999990-b"})
        sequenced_rows = [
            row | {"ledger_seq": 3 * index - 9} for index, row in enumerate(rows)
        ]
        self.random.shuffle(sequenced_rows)
        return sequenced_rows

    def sheet_row(self, row_index: int) -> dict:
        values = self.header() | self.fee()
        values["work_order_id"] = self.pick(
            [f"WO-{row_index // 2 + 1:06d}"], [*BAD_IDS, 17]
        )
        values["reference_number"] = self.pick(REFERENCES, [123, 4.5, 1e21, 7.0], 0.3)
        values["quantity"] = self.pick(
            [1, 2.0], [2.5, "7", "-3", " 4", "+5", "٣", 2**63], 0.4
        )
        invalid_timestamps = [
            "2022-02-30 00:00:00",
            "2022-1-3 4:05:06",
            "2022-01-03",
            44564,
        ]
        values["ts"] = self.pick(["2022-03-13 02:30:00"], invalid_timestamps, 0.3)
        extra_columns = {
            "Dock": self.pick(["4", ""]),
            "dock": "b",
            "source_file": "c",
            "a.b `c`": "d",
        }
        return {
            SHEET_HEADINGS[name]: value for name, value in values.items()
        } | extra_columns

    def workbook(self, rows: list[dict]) -> bytes:
        headings = [
            heading
            for heading in SHEET_HEADINGS.values()
            if self.random.random() < 0.93
        ]
        headings += self.pick([[], ["Dock", "dock"], ["source_file", None, "a.b `c`"]])
        self.random.shuffle(headings)
        grid = [[*headings, "Notes"]]
        for row in rows:
            cells = [
                *(row.get(heading) for heading in headings),
                "under a repeated heading",
            ]
            grid.append(self.pick([cells], [[], [""], [None] * 30 + ["stray"]]))
        content = build_workbook(grid, shared_strings=self.random.random() < 0.5)
        return self.pick(
            [content], [b"", b"plain text", content[: len(content) // 2]], 0.15
        )

    def workbook_files(self) -> list[dict]:
        files = []
        for site_id in range(10):
            rows = [self.sheet_row(row_index) for row_index in range(12)]
            for name in self.random.sample(
                ["a", "B", "é", "📦", "\uffee"], self.pick([1, 3, 5])
            ):
                content = self.workbook(rows[: self.pick([0, 5, 9, 12])])
                saved_at = START_TIME + timedelta(days=self.pick([0, 1]))
                metadata = {
                    "source_file": f"site {site_id}/{name}.xlsx",
                    "site_id": site_id,
                }
                files.append(metadata | {"saved_at": saved_at, "content": content})
        return files


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = EdgeCaseGenerator(seed)
    return {
        "submissions": generator.submissions(),
        "fee_lines": generator.fee_lines(),
        "uploads": generator.uploads(),
        "basket_orders": generator.basket_orders(),
        "form_events": generator.form_events(),
        "ledger": generator.ledger(),
        "workbook_files": generator.workbook_files(),
    }
