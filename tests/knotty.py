"""Random input tables with low-cardinality values, so that ties, duplicates and key collisions are common.

All values, including the deliberately malformed ones, are synthetic test data.
"""

import random

from tests.rows import (
    at,
    make_contact,
    day,
    entry,
    event,
    exported,
    invoice,
    item,
    listing,
    order,
)

RUN_DAY_OFFSETS = (-31, -30, -13, -10, -6, -5, -4, -3, 0, 1, 2, 3, 4, 7, 8, 9)
SUPPLIER_IDS = (
    "900",
    "900",
    "900",
    " 901",
    "902",
    "9.02-1",
    "903",
    "904",
    "905",
    "-1",
    "",
    None,
)
SUPPLIER_NAMES = (
    "Ñandú S.A.",
    "N\u0303andu\u0301 sa",
    "Otra Ltda.",
    "OTRA, LTDA",
    "Tercera",
    "...",
    None,
)
ORDER_NUMBERS = (
    "100001",
    "100002",
    "100003",
    "100011",
    "012345",
    "200000",
    "1234567",
    "",
    None,
)
ORDER_REFS = (
    *ORDER_NUMBERS,
    "OC-100001",
    "100002/100003",
    " 100003 ",
    "10001",
    "100-021",
    "1000012",
    "12,345",
    "N/A",
    "",
)
WAREHOUSES = ("01", "02", " 02", "03", "04", "99", "", None)
CITIES = ("Altamar", "Altamar", " Brisas", "Cumbre", "", None)
EMAILS = (
    "a@example.com;",
    "B@example.com; a@example.com;",
    "a@example.comb@example.com",
    ";",
    " ",
    None,
)
STATUS_PROGRESSION = ("....", "a...", "p...", "aa..", "pa..", "aaa.", "pp.p")
STATUS_CODES = ("a", "a", "p", " A", ".", ".", ". ", "e", "x", "a\t", "", None)


def generate_tables(seed: int = 7, n_invoices: int = 150) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    document_numbers = [f"K{i}" for i in range(n_invoices)]
    snapshots = [
        row
        for document_number in [*document_numbers, None, " "]
        for row in _history(rng, document_number)
    ]
    return {
        "invoice_snapshots": _add_duplicates(rng, snapshots),
        "invoice_export": _add_duplicates(
            rng,
            [
                _random_export_row(rng, row)
                for row in rng.sample(snapshots, 2 * n_invoices)
            ],
        ),
        "purchase_orders": _add_duplicates(
            rng, [_random_order(rng) for _ in range(40)]
        ),
        "warehouse_contacts": [
            make_contact("01", "a@example.com;", estado="Activa"),
            make_contact("02 ", "z@example.com;", estado="INACTIVA"),
            make_contact("02", "B@example.com; a@example.com"),
            make_contact("02", None),
            make_contact("03", " "),
            make_contact("04", "d@example.com;"),
            make_contact(None, "nobody@example.com;"),
        ],
        "exception_suppliers": [
            listing("901", "x@example.com", nombre="Otra Ltda"),
            listing("901 ", "x@example.com"),
            listing("901", None),
            listing("903", "y@example.com"),
            listing("90.2", "w@example.com", nombre="NANDU SA"),
            listing(None, "nobody@example.com", nombre="Tercera"),
        ],
        "notice_ledger": _add_duplicates(
            rng,
            [
                _random_ledger_entry(rng, rng.choice([*document_numbers, " "]))
                for _ in document_numbers
            ],
        ),
        "notice_queue": _add_duplicates(
            rng, [_random_item(rng, -1 - i, document_numbers[:40]) for i in range(300)]
        ),
        "delivery_log": _add_duplicates(
            rng, [_random_event(rng, -1 - i) for i in range(500)]
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    return rng.sample(rows, len(rows))


def _random_statuses(rng: random.Random, base_statuses: str) -> list:
    return [
        rng.choice(STATUS_CODES) if rng.random() < 0.08 else code
        for code in base_statuses
    ]


def _random_invoice_attributes(rng: random.Random) -> dict:
    supplier_id = rng.choice(SUPPLIER_IDS)
    return {
        "order_ref": rng.choice(ORDER_REFS),
        "supplier_id": supplier_id,
        "supplier_name": SUPPLIER_NAMES[
            SUPPLIER_IDS.index(supplier_id) % len(SUPPLIER_NAMES)
        ],
        "payment_form": rng.choices(
            ("Credito", " CREDITO", "Crédito", "Contado", None), (20, 4, 1, 2, 1)
        )[0],
        "document_date": rng.choice(
            (day(-40), day(-30), day(-22), day(-14), day(-6), day(1), None)
        ),
        "document_time": rng.choice(
            ("09:30:00", " 23:59:59", "24:00:00", "9:30:00", None)
        ),
        "due_date": rng.choice(
            ("2024/01/10", "2024/01/22 ", "2024/01/23", "2024/02/30", "2024/1/5", None)
        ),
        "buyer_city": rng.choice(CITIES),
        "invoice_uid": rng.choice(
            (f"ab{rng.randrange(200)}", f"AB{rng.randrange(200)}", None)
        ),
        "source_id": rng.choice(("9", "10", "11", None)),
    }


def _history(rng: random.Random, document_number: str | None) -> list[dict]:
    """Generate snapshots for up to three invoices that share a document number but change status independently."""
    rows = []
    start_index = rng.randrange(len(RUN_DAY_OFFSETS) - 3)
    for _ in range(rng.choice((1, 1, 2, 3))):
        attributes = _random_invoice_attributes(rng)
        stage = rng.randrange(3)
        advance_probability = rng.choice((0.0, 0.2, 0.5))
        for offset in RUN_DAY_OFFSETS[start_index : start_index + rng.randrange(2, 16)]:
            stage = min(
                stage + (rng.random() < advance_probability),
                len(STATUS_PROGRESSION) - 1,
            )
            if rng.random() < 0.9:
                inserted_at = at(offset, rng.choice((8, 8, 8, 17)))
                rows.append(
                    invoice(
                        document_number,
                        _random_statuses(rng, STATUS_PROGRESSION[stage]),
                        inserted_at=inserted_at,
                        **attributes,
                    )
                )
    return rows


def _random_export_row(rng: random.Random, row: dict) -> dict:
    malformed_fields = {
        "fecha_documento": rng.choice(("15/01/2024", "2024/01/15\n", "0000/01/01"))
    }
    return exported(row, **(malformed_fields if rng.random() < 0.05 else {}))


def _random_order(rng: random.Random) -> dict:
    row = order(
        rng.choice(ORDER_NUMBERS),
        rng.choice(WAREHOUSES),
        rng.choice(SUPPLIER_IDS),
        on=rng.choice((-200, -93, -92, -88, -32, -31, -28, -5, -5, 0, 1, 4)),
        vr_pendiente=rng.choice(("$ 1,234.50", "-7", "0.5", "1.234", "n/a", None)),
    )
    return row | ({"fecha": "2023/13/01"} if rng.random() < 0.05 else {})


def _random_ledger_entry(rng: random.Random, document_number: str) -> dict:
    return entry(
        document_number,
        receipts=rng.choice((0, 0, 1, 1, 2, 5, 6, 6, 7)),
        decisions=rng.choice((0, 0, 0, 0, 0, 1, 2, 2, 4)),
        statuses=_random_statuses(rng, rng.choice(STATUS_PROGRESSION[1:5])),
        order_ref=rng.choice(ORDER_REFS),
        email=rng.choice(EMAILS),
        route=rng.randint(1, 5),
        updated_at=at(rng.choice((-60, -10, -4, -3, -3)), rng.choice((8, 9))),
        closed=rng.random() < 0.1,
    )


def _random_item(rng: random.Random, item_id: int, document_numbers: list[str]) -> dict:
    return item(
        item_id,
        rng.choice([*document_numbers, None, " "]),
        _random_statuses(
            rng,
            rng.choice(
                (*STATUS_PROGRESSION, *STATUS_PROGRESSION[1:5], "e...", "ae..", "ee..")
            ),
        ),
        order_ref=rng.choice(ORDER_REFS[:3]),
        email=rng.choice(EMAILS),
        route=rng.choice((1, 1, 3, 4, 4, 5)),
        warehouse=rng.choice(WAREHOUSES),
        queued_at=at(rng.choice((0, 1, 20)), rng.choice((8, 23))),
    )


def _random_event(rng: random.Random, event_id: int) -> dict:
    address = rng.choice(("a@example.com", " B@example.com", "x@example.com", "", None))
    outcomes = (
        "bounced",
        " Bounced",
        "deferred",
        "lost",
        *(() if address == "x@example.com" else ("delivered",)),
    )
    return event(
        event_id,
        rng.choice((*range(-310, 0), None)),
        rng.choice(outcomes),
        address,
        rng.randrange(3),
    )
