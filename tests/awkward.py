"""Small random feeds of edge cases that satisfy only the real feeds' data contracts.

All values are synthetic, including the malformed JSON.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from decimal import Decimal
from random import Random

from changeloom import schema
from changeloom.procedures.orders import LINE_FIELDS
from changeloom.procedures.products import PATCH_FIELDS
from changeloom.procedures.upserts import ACCOUNT_FIELDS, CUSTOMER_FIELDS
from changeloom.sources.sync import SYNCED_TABLES
from tests.builders import to_json_object

CHANGES_PER_TABLE, CALLS_PER_PROCEDURE = 150, 40

HOT_ID = 1
EDGE_CASE_IDS = (-7, 0, *range(2, 16), 65_536, 2**32 + 1, 2**53 + 1, 2**62)
EDGE_CASE_STRINGS = (
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi"',
    "<b>&amp;</b>",
    "back\\slash",
    "two\nlines\t",
    "é😀",
)
EDGE_CASE_CODES = (*EDGE_CASE_STRINGS, *(f"C-{number}" for number in range(12)))
TEXT_CHOICES_BY_COLUMN = {
    "status": (
        "Open",
        "Open",
        "open",
        "Closed",
        "Closed ",
        "On Hold",
        "a.b`c",
        "customer_id",
    ),
    "stage": ("Prospect", "Won", "won", "Lost"),
    "country": ("US", "US", "us", "DE"),
    "region": ("North", "north", "North ", ""),
    "wh_code": ("WH-004", "WH-001", "W'H", "<WH>"),
    "run_month": ("2025-01", "2025-02"),
}
CHOICES_BY_TYPE = {
    schema.INT: (-3, 0, 1, 2, 7, 2**31 - 1),
    schema.FLAG: (True, True, False),
    schema.DATE: (
        date(1969, 12, 31),
        date(2024, 2, 29),
        date(2025, 3, 1),
        date(2025, 7, 2),
    ),
    schema.MONEY: tuple(
        map(
            Decimal,
            ("0", "-0.005", "-0.0049", "0.125", "99.9999", "100", "500", "90000"),
        )
    )
    + (Decimal("99999999999999.9999"),),
    schema.DOLLARS: tuple(map(Decimal, ("0", "-1.5", "1000", "1000", "123456.78"))),
    schema.TIME: (
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
        datetime(2025, 2, 28, 23, 59, 59, 999_999),
        datetime(2025, 3, 1),
        datetime(2025, 4, 6, 2, 30),
        datetime(2025, 5, 1, 14),
        datetime(2025, 6, 30, 12, 0, 0, 1),
        datetime(2025, 9, 28, 2, 30),
    ),
}
LOAD_TIMES = (
    datetime(2025, 1, 1),
    datetime(2025, 2, 28, 23),
    datetime(2025, 3, 1),
    datetime(2025, 4, 6, 2),
    datetime(2025, 5, 1),
    datetime(2025, 5, 1, 14),
    datetime(2025, 8, 1),
)
ARRAY_FIELDS = {
    "upsert_customers": CUSTOMER_FIELDS,
    "merge_accounts": ACCOUNT_FIELDS,
    "patch_products": PATCH_FIELDS,
    "append_lines": LINE_FIELDS,
}
SCALAR_ARG_PROCEDURES = (
    "reprice_category",
    "update_price",
    "update_order",
    "delete_order",
    "stamp_notes",
    "close_run",
    "update_stage",
    "update_cost",
    "insert_movement",
)
ID_ARGUMENTS = (
    "order_id",
    "product_id",
    "category_id",
    "sku_id",
    "wh_id",
    "run_id",
    "opp_id",
)


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate shuffled edge-case rows for every feed, keyed by feed name."""
    generator = _EdgeCaseGenerator(seed)
    feeds = {feed: [] for feed in schema.FEED_SCHEMAS}
    for table in schema.SOURCE_TABLES:
        feeds[table.feed] += (
            generator.listing(table) if table.is_lookup else generator.changes(table)
        )
    feeds[schema.SYNC_RECORDS] += generator.sync_records()
    feeds[schema.CALLS] += generator.calls()
    feeds[schema.ACTIVITIES] += generator.activities()
    for rows in feeds.values():
        generator.shuffle(rows)
    return feeds


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.numbers = itertools.count(1)

    def maybe(self, value: object, null_probability: float = 0.2) -> object:
        return None if self.random() < null_probability else value

    def value(self, data_type: str, name: str = "") -> object:
        if data_type == schema.ID:
            return HOT_ID if self.random() < 1 / 3 else self.choice(EDGE_CASE_IDS)
        if data_type == schema.TEXT:
            return self.choice(
                TEXT_CHOICES_BY_COLUMN.get(
                    name, EDGE_CASE_CODES if "code" in name else EDGE_CASE_STRINGS
                )
            )
        return self.choice(CHOICES_BY_TYPE[data_type])

    def row(self, fields: Iterable[schema.Field]) -> dict:
        return {
            f.name: self.maybe(self.value(f.type, f.name), 0.25 * f.optional)
            for f in fields
        }

    def json_object(self, fields: tuple[schema.Field, ...]) -> str:
        row = self.row(fields)
        payload = {field.source_name: row[field.name] for field in fields}
        field = self.choice(fields)
        random_value = self.random()
        if random_value < 0.05:
            payload[field.source_name.lower()] = payload.pop(field.source_name)
        elif random_value < 0.15:
            payload[field.source_name] = self.choice(
                ("n/a", None, 10**20, [1], "2025-02-30")
            )
        elif random_value < 0.25 and isinstance(row[field.name], int | Decimal):
            payload[field.source_name] = str(row[field.name])
        elif random_value < 0.3:
            payload |= {"Origin": {"OppId": 5, "AccountId": 5}, "AccountCode": "C-1"}
        return to_json_object(payload)

    def damaged(self, text: str) -> str:
        if self.random() < 0.05:
            return self.choice(
                (text[:-1], text + "}", f"[{text}]", f"{text},{text}", "", "null")
            )
        return text

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10) + rows[:1] * 20

    def listing(self, table: schema.SourceTable) -> list[dict]:
        ids = [HOT_ID, *self.sample(EDGE_CASE_IDS, len(EDGE_CASE_IDS) - 3)]
        return [self.row(table.fields) | {table.key: row_id} for row_id in ids]

    def changes(self, table: schema.SourceTable) -> list[dict]:
        rows = [
            {
                "seqno": next(self.numbers),
                "op": self.choice(("I", "U", "U", "U", "D", None, None)),
                "commit_ts": self.maybe(self.value(schema.TIME)),
                "loaded_at": self.choice(LOAD_TIMES),
                "payload": self.damaged(self.json_object(table.fields)),
                **self.row(table.fields),
            }
            for _ in range(CHANGES_PER_TABLE)
        ]
        return self.with_copies(rows)

    def sync_records(self) -> Iterator[dict]:
        for table in self.choices(SYNCED_TABLES[:-1], k=CHANGES_PER_TABLE):
            yield {
                "record_id": next(self.numbers),
                "sync_id": self.randrange(3),
                "source_table": self.choice(
                    (*[table.name] * 8, table.name.lower(), "")
                ),
                "emitted_at": self.choice(LOAD_TIMES),
                "payload": self.damaged(self.json_object(table.fields)),
            }

    def calls(self) -> Iterator[dict]:
        for proc_name in (*ARRAY_FIELDS, *SCALAR_ARG_PROCEDURES) * CALLS_PER_PROCEDURE:
            fields = ARRAY_FIELDS.get(proc_name, LINE_FIELDS)
            elements = [self.json_object(fields) for _ in range(self.randrange(4))]
            yield {
                "call_id": next(self.numbers),
                "proc_name": proc_name,
                "called_at": self.value(schema.TIME),
                **{
                    argument: self.maybe(self.value(schema.ID), 0.1)
                    for argument in ID_ARGUMENTS
                },
                "new_status": self.maybe(self.value(schema.TEXT, "stage")),
                "notes": self.maybe(self.value(schema.TEXT)),
                "amount": self.maybe(self.value(schema.MONEY)),
                "pct_bump": self.maybe(
                    Decimal(self.choice(("0", "0.05", "-1.000001", "999")))
                ),
                "qty_change": self.maybe(self.value(schema.INT)),
                "json_arg": self.maybe(self.damaged(f"[{','.join(elements)}]"), 0.1),
            }

    def activities(self) -> list[dict]:
        rows = [
            {
                "activity_id": f"activity-{next(self.numbers)}",
                "activity_ts": self.value(schema.TIME),
                "loaded_at": self.choice(LOAD_TIMES),
                "entity_type": self.choice(
                    ("ACCOUNT", "CONTACT", "OPPORTUNITY", "account")
                ),
                "entity_id": self.value(schema.ID),
                "activity_type": self.choice(("CALL", "STAGE_CHANGE", "stage_change")),
                "performed_by": self.maybe(self.value(schema.TEXT)),
                "description": self.maybe(self.value(schema.TEXT)),
                "amount_changed": self.maybe(self.value(schema.DOLLARS), 0.6),
            }
            for _ in range(CHANGES_PER_TABLE)
        ]
        return self.with_copies(rows)
