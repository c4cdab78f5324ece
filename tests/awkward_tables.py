"""Small synthetic test tables with a high density of edge cases.

A few cards and merchants share a small set of timestamps that fall exactly on, just before and just after
the rule boundaries. Keys are null, unmatched, negative or duplicated, and the text is deliberately
malformed.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardsieve.plans.load import SOURCES
from cardsieve.schemas import SCHEMAS, TRANSACTION_COLUMNS

# Year and month boundaries, a leap day, daylight saving gaps and overlaps, and a pre-epoch timestamp.
ANCHOR_TIMES = [
    datetime(2015, 1, 1),
    datetime(2016, 1, 1),
    datetime(2016, 2, 29, 23, 45),
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 11, 1, 1, 30),
    datetime(2018, 1, 1),
    datetime(2019, 1, 1),
    datetime(1969, 12, 31, 23, 50),
]
BOUNDARY_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 10, 15, 30, 60)
] + [timedelta(days=days) for days in (1, 7, 28, 30, 90)]
VALID_MONEY = [
    "$10.00",
    "10",
    "$-10.00",
    " -$10.0 ",
    "$0.00",
    "-0",
    "$2,405.90",
    "$0.01",
    "$25,000",
    "$9999999999.99",
]
INVALID_MONEY = [
    None,
    "",
    "$",
    "NaN",
    "1e3",
    "€18.40",
    "$７.５０",
    "12.345",
    "5\n",
    ".5",
    "5.",
    "+5",
    "12345678901",
]
STATES = [
    "ZK",
    "ZK",
    "ZK",
    "zk ",
    " ZK",
    "QD",
    "",
    "  ",
    None,
    "Nördland",
    'Isle "B", north',
    "𝔸land",
    "￮",
]
ERRORS = [None] * 5 + [
    "",
    " ",
    ",",
    "Bad PIN",
    "Bad PIN",
    "bad pin",
    "Bad PIN, Bad PIN,,Glitch ",
    "\tGlitch",
]
CITIES = [
    "WEB",
    " padded ",
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    "#hash",
    "two\nlines",
    "null",
    "",
    None,
]


def write_parquet(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema. Omitted columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name])),
        data_dir / f"{table_name}.parquet",
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every declared table to `data_dir`. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_parquet(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def write_csv_delivery(raw_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the raw source files with Python's CSV writer, which is independent of Spark's CSV reader."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        with open(
            raw_dir / source.file_name, "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(file, SCHEMAS[source.table].names)
            writer.writeheader()
            writer.writerows(tables[source.table])
    return str(raw_dir)


def generate_edge_case_tables(seed: int = 7, size: int = 1500) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 3 * size), size) + [2**63 - 1, -(2**63)]
    transactions = [_random_transaction(rng, id_) for id_ in ids]
    hot_key_txn = transactions[0] | {"merchant_state": "ZK", "mcc": 1}
    transactions = (
        [hot_key_txn] * 300
        + transactions[1:]
        + rng.choices(transactions[1:], k=size // 10)
    )
    rng.shuffle(transactions)

    def random_label(candidate_ids: list[int]) -> dict:
        return {
            "transaction_id": rng.choice(candidate_ids),
            "is_fraud": rng.choice([True, None] + [False] * 6),
        }

    ids_with_orphans = ids + list(range(10**6, 10**6 + 50))
    return {
        "card_transactions": transactions,
        "fraud_labels": [random_label(ids_with_orphans) for _ in range(size)]
        + [random_label([hot_key_txn["id"]]) for _ in range(40)],
        "cards": [_random_card(rng, id_) for id_ in range(-1, 30)],
        "card_users": [_random_user(rng, id_) for id_ in range(-1, 16)],
        "mcc_codes": [
            {"mcc_code": code, "description": text}
            for code, text in enumerate(
                [
                    "Fuel Counters",
                    "Fuel Counters",
                    "fuel counters",
                    None,
                    "",
                    'Tea, "fine"',
                ],
                1,
            )
        ],
        "transaction_updates": [
            _random_correction(rng, rng.choice(transactions[:60]))
            | {"update_id": update_id, "batch_no": rng.choice([-1, 2, 5])}
            for update_id in rng.sample(range(1000), 120)
        ],
        "label_updates": [
            random_label(ids[:1] * 30 + ids_with_orphans[-110:])
            | {
                "update_id": update_id,
                "is_fraud": rng.choice([True, False, None]),
                "decided_at": _random_timestamp(rng),
            }
            for update_id in rng.sample(range(1000), 500)
        ],
        "transaction_lines": _random_csv_lines(rng),
        "label_documents": _make_documents(
            '{"target": {"1": "Yes", "1": "No", "002": " yEs ", "x3": "Yes", "4": null, "5": "maybe", "6": true}}',
            json.dumps(
                {
                    "note": {"target": {"7": "Yes"}},
                    "target": {"8": "NO", "9" * 19: "No"},
                },
                indent=2,
            ),
            '{"target": {"10": "Yes"',
            '{"target": ["Yes"]}',
            '{"target": {}}',
            '{"target": {"11": "Yes"}} and more',
        ),
        "code_documents": _make_documents(
            '{"1": "Old", "7": "First", "07": "Last", "8": 5, "x": "No code", "2": null}',
            '{"1": "Caf\\u00e9 \\"A\\"", "9": "", "10": {"10": "Nested"}}',
            '{"1": "Cut off',
            '[{"1": "In a list"}]',
        ),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return (
        rng.choice(ANCHOR_TIMES)
        + rng.choice([1, -1]) * rng.choice(BOUNDARY_OFFSETS)
        + jitter
    )


def _random_money(rng: random.Random) -> str | None:
    return rng.choice(
        VALID_MONEY[:4] * 12
        + VALID_MONEY
        + INVALID_MONEY
        + [f"${rng.randrange(5000) / 100}"] * 20
    )


def _random_transaction(rng: random.Random, id_: int) -> dict:
    return {
        "id": id_,
        "date": _random_timestamp(rng) if rng.random() > 0.05 else None,
        "client_id": rng.choice([None, 99, *range(-1, 14)]),
        "card_id": rng.choice([1] * 20 + [2] * 8 + [None, 99, *range(-1, 28)]),
        "amount": _random_money(rng),
        "use_chip": rng.choice(["swipe", "chip", "online", "Online", "", None]),
        "merchant_id": rng.choice([1] * 12 + [None, *range(-1, 20)]),
        "merchant_city": rng.choice(CITIES),
        "merchant_state": rng.choice(STATES),
        "zip": rng.choice(["01234", "58523.0", None]),
        "mcc": rng.choice([None, 99, *range(1, 7)]),
        "errors": rng.choice(ERRORS),
    }


def _random_correction(rng: random.Random, original: dict) -> dict:
    new_values = _random_transaction(rng, rng.randrange(10**5, 10**5 + 10))
    return original | {
        name: new_values[name]
        for name in rng.sample(TRANSACTION_COLUMNS, rng.choice([0, 1, 3]))
    }


def _random_card(rng: random.Random, id_: int) -> dict:
    return {
        "id": id_,
        "client_id": rng.choice([None, 99, *range(14)]),
        "card_brand": rng.choice(["Alpha", "alpha", "Alpha ", None]),
        "card_type": rng.choice(["debit", "credit", None]),
        "has_chip": rng.choice([True, False, None]),
        "credit_limit": _random_money(rng),
        "acct_open_date": rng.choice([date(2015, 1, 1), date(2016, 1, 1), None]),
        "expires": rng.choice([date(2018, 1, 1), date(2030, 1, 1), None]),
    }


def _random_user(rng: random.Random, id_: int) -> dict:
    return {
        "id": id_,
        "birth_year": rng.choice([1955, 1985, 1986, 2020, None]),
        "gender": rng.choice(["f", "M", None]),
        "home_state": rng.choice(STATES),
        "yearly_income": rng.choice(["$25,000", "$24,999.99", "$-1", "n/a", None]),
        "total_debt": _random_money(rng),
        "credit_score": None,
    }


def _random_csv_lines(rng: random.Random) -> list[dict]:
    invalid_values = {
        "id": ["", "-1", "1" * 19, " 1", "１"],
        "card_id": ["none", "1.2e6"],
        "date": [
            "2019-02-30 10:00:00",
            "2019-01-01 24:00:00",
            "2019-01-01 23:59:60",
            "2019-1-1 10:00:00",
            "2019",
        ],
    }
    lines = []
    for index in range(300):
        row = _random_transaction(rng, index)
        row |= {
            "date": rng.choice([None, *ANCHOR_TIMES]),
            "merchant_city": rng.choice(CITIES[:7]),
        }
        if rng.random() < 0.3:
            column = rng.choice(list(invalid_values))
            row[column] = rng.choice(invalid_values[column])
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(row.values())
        line = buffer.getvalue()
        lines.append(
            rng.choice(
                [line] * 12
                + ["", " ", line + ",", line[:40], line + '"', ",".join(row)]
            )
        )
    return [
        {
            "line_id": index,
            "file_name": f"part_{index % 3}.csv",
            "line_no": index // 3 + 1,
            "line": line,
        }
        for index, line in enumerate(lines)
    ]


def _make_documents(*bodies: str) -> list[dict]:
    texts = [bodies[0], *bodies, None, "", "plain text"]
    return [{"doc_id": doc_id, "body": body} for doc_id, body in enumerate(texts)]
