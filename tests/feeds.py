"""Small feed tables for tests. All people, addresses and corrupted values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarmac.model import FEEDS, INITIAL_DATE
from tarmac.sources.export_paths import export_stem
from tarmac.sources.feed_tables import SCHEMAS

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULTS = {
    "airports": ["XYZ", "Field", "Town", "Land"],
    "flights": ["ZZ1", "Zed Air", "A1", "A2", "2025-10-05", "08:00", "10:00", "Jet"],
    "passengers_en": [
        "Ann",
        "Lee",
        "Female",
        "Landish",
        None,
        "1990-04-03",
        "2020-01-01",
    ],
    "passengers_fr": [
        "Luc",
        "Roy",
        "Homme",
        "Landais",
        None,
        "03/04/1990",
        "01/01/2020",
    ],
    "bookings": ["P1", "F1", "A1", "Economy", "100", "EUR", "2025-09-01", "Web"],
}


def day(number: int) -> date:
    """Return the date for a day number: day 0 is the initial batch and day 1 is September 1."""
    return INITIAL_DATE + timedelta(days=number)


def at_midnight(number: int) -> datetime:
    return datetime.combine(day(number), datetime.min.time())


def row(feed: str, key: str | None, day_number: int, **values: str | None) -> dict:
    """Build a raw row for `feed`, using default values for unspecified columns."""
    defaults = dict(zip(FEEDS_BY_NAME[feed].columns, [key, *_DEFAULTS[feed]]))
    assert values.keys() <= defaults.keys()
    return defaults | values | {"snapshot_date": day(day_number)}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all feed tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in SCHEMAS.items():
        fields = [column.split() for column in schema_ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def as_csv(columns: list[str], rows: list[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def write_export(
    folder: Path, feed: str, day_number: int, rows: list[dict], chunk_suffix: str = ""
) -> Path:
    """Write one CSV file to an export folder."""
    path = (
        folder
        / f"{export_stem(FEEDS_BY_NAME[feed], day(day_number))}{chunk_suffix}.csv"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        as_csv(list(FEEDS_BY_NAME[feed].columns), rows, lineterminator="\n").encode()
    )
    return path


def inbox(*files: tuple[str, str]) -> list[dict]:
    """Build inbox rows from (path, content) pairs, given in delivery order."""
    return [
        {
            "file_id": 1000 - index,
            "file_path": path,
            "delivered_at": at_midnight(40) + timedelta(minutes=index),
            "content": content,
        }
        for index, (path, content) in enumerate(files)
    ]


def messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality feeds with frequent ties, gaps, duplicates and invalid values."""
    rng = random.Random(seed)
    airports = [f"A{n}" for n in range(6)]
    flights = [f"F{n}" for n in range(60)]
    passengers = [f"P{n}" for n in range(45)]
    days = [0, 1, 2, 9, 13, 15, 16, 22, 29, 30]
    times = [
        "00:00",
        "00:45:59",
        "01:30",
        "01:30:00",
        "07:30",
        "08:15",
        "23:15",
        "23:59",
        "24:00",
    ]
    names = [
        "Ann",
        " ann",
        "Anne",
        "Zoé",
        "ZOÉ",
        "Zoe",
        'Jo "J", Jr',
        "a\\b\nc",
        "李",
        "NA",
        " ",
    ]
    birth_dates = [(2000, 2, 29), (2007, 9, 30), (2007, 10, 1)]
    birth_dates += [(2026, 10, 1), (1990, 2, 31), (1900, 1, 1)]
    emails = [
        f"{name}{n}@mail.example" for n in range(20) for name in ("user", " USER")
    ]
    passenger_choices = [
        names,
        names,
        ["Male", "Homme", "Femme", "femme"],
        ["Landish", "Landais"],
        emails,
    ]
    iso_dates = [
        fmt.format(*birth_date)
        for birth_date in birth_dates
        for fmt in ("{}-{}-{}", "{}-{:02}-{:02}")
    ]
    french_dates = [f"{d}/{m:02}/{y}" for y, m, d in birth_dates] + ["2000-02-29"]
    booking_dates = [
        str(day(n)) for n in (-40, -1, 0, 1, 2, 4, 8, 9, 15, 16, 22, 23, 24, 29, 30, 31)
    ]
    choices = {
        "airports": [
            ["XYZ", "ABC"],
            ["Field", "Port, North"],
            ["Town", "None"],
            ["NA", "Land"],
        ],
        "flights": [
            ["ZZ1", "ZZ2"],
            ["Zed Air", "zed air", "Aéro Ü", "Air, Ltd"],
            airports[:3],
            [*airports[:3], "A9"],
            ["2025-09-30", "2025-10-01", "2025-10-1", "2025-10-02", "2025-02-30"],
            times,
            times,
            ["Jet", "Prop"],
        ],
        "passengers_en": [*passenger_choices, iso_dates, iso_dates],
        "passengers_fr": [*passenger_choices, french_dates, french_dates],
        "bookings": [
            [*passengers, *["P0"] * 20, "P99"],
            [*flights, *["F0", "F1", "F2"] * 15, "F99"],
            [*airports, "A9"],
            ["Economy"] * 5 + ["Business", "First", "economy"],
            [
                "100",
                "99.90",
                "99.9",
                "101.5",
                "102",
                "1.005",
                "-0.125",
                "0",
                "99000",
                "1,5",
                "NaN",
            ],
            ["EUR"] * 4 + ["USD", "GBP", "CHF", "CAD", "eur"],
            [*booking_dates, "2025-9-2", "2025-02-28", "02/09/2025"],
            ["Web", "Mobile", "Phone"],
        ],
    }

    def sample_value(options: list[str]) -> str | None:
        return rng.choice([None, ""] if rng.random() < 0.05 else options)

    def generate_row(feed: str, key: str | None, number: int) -> dict:
        values = dict(
            zip(FEEDS_BY_NAME[feed].columns[1:], map(sample_value, choices[feed]))
        )
        return row(feed, key, number, **values)

    def generate_snapshots(feed: str, keys: list[str], skipped_day: int) -> list[dict]:
        rows = []
        for key in [*keys, ""]:
            current = generate_row(feed, key, 0)
            for number in days:
                changed_column = rng.choice(FEEDS_BY_NAME[feed].columns[1:])
                update = generate_row(feed, key, number)
                current = current | {"snapshot_date": day(number)}
                if rng.random() < 0.4:
                    current[changed_column] = update[changed_column]
                if number != skipped_day:
                    rows += [current] * rng.choices([0, 1, 2], [2, 7, 1])[0]
        return rows

    def generate_bookings(
        count: int, day_numbers: list[int], nb_ids: int
    ) -> list[dict]:
        ids = [f"B{n}" for n in range(nb_ids)]
        return [
            generate_row("bookings", sample_value(ids), rng.choice(day_numbers))
            for _ in range(count)
        ]

    def build_csv_file(
        feed: str, number: int, rows: list[dict], chunk_suffix: str = ""
    ) -> tuple[str, str]:
        columns = rng.sample(
            [*FEEDS_BY_NAME[feed].columns, "extra"],
            len(FEEDS_BY_NAME[feed].columns) + 1,
        )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = as_csv(
            columns, rows, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        content = bom + text + rng.choice(["", "\n\n", "too,short"])
        return (
            f"{export_stem(FEEDS_BY_NAME[feed], day(number))}{chunk_suffix}.csv",
            content,
        )

    def generate_batch(feed: str, keys: list[str], number: int) -> list[dict]:
        return [
            generate_row(feed, key, number) for key in rng.choices(keys, k=len(keys))
        ]

    delivery_paths = [
        f"{export_stem(feed, day(n))}.csv" for feed in FEEDS for n in [*days, 5, 9, 30]
    ]
    delivery_paths = rng.sample(delivery_paths, len(delivery_paths) - 8)
    delivery_paths += [
        "2025-08/flights_2025-08-31.csv",
        "2025-09/flights_2025-09-31.csv",
        "notes.txt",
    ]
    return {
        "airports": generate_snapshots("airports", airports, skipped_day=22),
        "flights": generate_snapshots("flights", flights, skipped_day=9),
        "passengers_en": generate_snapshots(
            "passengers_en", passengers[:30], skipped_day=29
        ),
        "passengers_fr": generate_snapshots(
            "passengers_fr", passengers[20:], skipped_day=2
        ),
        "bookings": generate_bookings(900, days, nb_ids=1200),
        "inbox_files": inbox(
            build_csv_file("airports", 31, []),
            build_csv_file("flights", 31, generate_batch("flights", flights, 31), ".1"),
            build_csv_file("flights", 31, generate_batch("flights", flights, 31), ".1"),
            build_csv_file("flights", 31, generate_batch("flights", ["F99"], 31), ".2"),
            build_csv_file("flights", 32, generate_batch("flights", flights, 32), ".1"),
            ("2025-10/flights_2025-10-02.2.csv", "flight_id,airline\nF1,Other Air\n"),
            build_csv_file(
                "passengers_en", 31, generate_batch("passengers_en", passengers, 31)
            ),
            build_csv_file(
                "passengers_fr", 32, generate_batch("passengers_fr", passengers, 32)
            ),
            build_csv_file("bookings", 30, generate_bookings(20, [30], nb_ids=2000)),
            build_csv_file("bookings", 31, generate_bookings(150, [31], nb_ids=2000)),
            ("2025-10/bookings_2025-10-02.csv", ""),
            ("2025-10/bookings_2025-10-03.csv.tmp", "booking_id\nB1\n"),
            ("2025-09/bookings_2025-10-03.csv", "booking_id\nB1\n"),
        ),
        "deliveries": [
            {
                "delivery_id": index,
                "file_path": path,
                "delivered_at": at_midnight(
                    sorted(delivery_paths).index(path) // 3 + rng.randrange(3)
                ),
            }
            for index, path in enumerate(delivery_paths)
        ],
        "stored_rates": [
            {"currency": currency, "rate_to_eur": rate}
            for currency, rate in (("GBP", 1.125), ("CHF", None), ("CAD", float("inf")))
        ],
        "daily_rates": [
            {
                "currency": rng.choice(["USD", "GBP", "CHF"]),
                "rate_date": day(rng.randrange(-3, 25, 3)),
                "rate_to_eur": rng.choice(
                    [0.905, 0.91, 1.1234, None, 0.0, float("nan")]
                ),
                "published_at": at_midnight(rng.randrange(2)),
            }
            for _ in range(60)
        ],
    }
