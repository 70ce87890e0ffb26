"""Small test tables covering edge cases. All values and malformed lines are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from tablearn.sources.schemas import SCHEMAS
from tests.support import Tables

NAN, INF = float("nan"), float("inf")
MAX_LONG, MAX_INT = 2**63 - 1, 2**31 - 1

# Strings that differ only in case, padding or Unicode normalization, sort differently in UTF-16
# and code point order, or would break SQL if left unescaped.
EDGE_CASE_STRINGS = [
    "US",
    "us",
    "US ",
    "",
    "  ",
    "OTHER",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
    'it\'s \\ "x", ${y} `z` %',
    None,
]
COUNTRY_GROUPS = [
    ("US", "US"),
    ("GB", "GB"),
    ("DE", "EUROPE"),
    (EDGE_CASE_STRINGS[10], "EUROPE"),
]


def day(offset: int) -> dt.date:
    return dt.date(2023, 10, 1) + dt.timedelta(days=offset)


def sale(house_id: int, **changes) -> dict:
    """Generate a realistic sale seeded by ``house_id``, with overrides from ``changes``."""
    rng = random.Random(house_id)
    sqft_living = rng.randint(600, 4000)
    grade = rng.randint(6, 10)
    row = {name: rng.randint(1, 2000) for name in SCHEMAS["house_sales"]}
    return row | {
        "house_id": house_id,
        "sale_date": day(rng.randint(0, 180)),
        "price": 150.0 * sqft_living + 20_000 * grade + rng.randint(0, 50_000),
        "bedrooms": rng.randint(1, 6),
        "bathrooms": rng.randint(4, 14) / 4,
        "sqft_living": sqft_living,
        "sqft_above": rng.randint(sqft_living // 2, sqft_living),
        "floors": rng.randint(2, 6) / 2,
        "waterfront": int(rng.random() < 0.1),
        "condition_score": rng.randint(2, 4),
        "zipcode": rng.choice([2, 10, 300]),
        "grade": grade,
        **changes,
    }


def observation(user_id: int, month: int = 0, **changes) -> dict:
    """Generate a realistic observation of an active subscriber, seeded by user and month."""
    rng = random.Random(f"{user_id}/{month}")
    last_month_views = rng.choice([None, 0, 2, 5, 9, 30])
    return {
        "user_id": user_id,
        "observation_date": day(31 * month),
        "is_cancelled": False,
        "payment_method_type": rng.choice(["CARD", "CARD", "WALLET"]),
        "country": rng.choice(["US", "US", "GB", "DE"]),
        "rebill_period_in_months": rng.choice([1, 1, 6, 12]),
        "first_sub": rng.choice([None, 1]),
        "age": rng.randint(0, 30),
        "all_time_views": rng.choice([None, rng.randint(0, 200)]),
        "last_month_views": last_month_views,
        "next_month_views": rng.choice([None, 0, 3] + [last_month_views] * 4),
        **changes,
    }


def csv_line(row: dict) -> str:
    return ",".join("" if value is None else str(value) for value in row.values())


def build_csv_line_rows(files: list[tuple[str, str, list[str | None]]]) -> list[tuple]:
    """Build ``csv_lines`` rows from (folder, file name, lines) tuples given in arrival order."""
    rows = (
        (folder, file_name, line_no, line)
        for folder, file_name, lines in files
        for line_no, line in enumerate(lines, start=1)
    )
    return [(10 * i, *row) for i, row in enumerate(rows, start=1)]


def create_edge_case_tables(folder: Path) -> Tables:
    """Write all input tables, splitting each across two files."""
    rng, tables = random.Random(7), Tables(folder)
    rows_by_table = {
        "house_sales": _house_sales(),
        "chapter_views": _chapter_views(rng),
        "free_trials": _free_trials(rng),
        "country_groups": COUNTRY_GROUPS,
        "gym_results": _gym_results(rng),
        "course_views": _course_views(rng),
        "course_requests": [
            (1, 3),
            (1, 3),
            (2, 999),
            (None, 3),
            (500, None),
            (501, 3),
            (501, 4),
        ],
        "courses": [
            (3, "Intro"),
            (4, None),
            (MAX_LONG, " padded "),
            (999, "Never watched"),
        ],
        "csv_lines": _csv_lines(),
        "embeddings": _embeddings(rng),
    }
    for name, rows in rows_by_table.items():
        rows = rng.sample(rows, len(rows))
        tables.add(name, rows[::2]).add(name, rows[1::2])
    return tables


def _house_sales() -> list[dict]:
    edge_cases = [
        *({"price": price} for price in (None, NAN, INF, 1.0, -0.0)),
        {"price": None, "zipcode": 77},
        {"bathrooms": NAN},
        {"floors": -INF},
        {"sqft_living": 0},
        {"sqft_living": None},
        {"sqft_above": None},
        {"sqft_above": 0, "bedrooms": 0},
        {"bedrooms": None, "grade": None},
        {"zipcode": None},
        {"zipcode": -5},
        {"sale_date": day(400)},
    ]
    rows = [sale(house_id) for house_id in [*range(-5, 115), MAX_LONG]]
    rows += [sale(1000 + i, **overrides) for i, overrides in enumerate(edge_cases)]
    # Make one column constant, one all null, and give one a large mean with low variance.
    for i, row in enumerate(rows):
        row.update(longitude=0.1, yr_renovated=None, sqft_lot=2_000_000 + i % 7)
    return rows + rows[:3] + rows[-16:]


def _chapter_views(rng: random.Random) -> list[dict]:
    rows = [
        observation(user_id, month, is_cancelled=rng.choice([False] * 6 + [True, None]))
        for user_id in [*range(-3, 60), MAX_LONG]
        for month in range(rng.randint(1, 6))
    ]
    rows += [
        observation(
            100 + i,
            month,
            country=text,
            payment_method_type=rng.choice(EDGE_CASE_STRINGS),
        )
        for i, text in enumerate(EDGE_CASE_STRINGS)
        for month in (0, 4)
    ]
    rows += [
        observation(200, age=None),
        observation(201, rebill_period_in_months=None),
        observation(202, next_month_views=-4, last_month_views=-1),
        observation(203, month=12),
    ]
    return rows + rows[:5]


def _free_trials(rng: random.Random) -> list[tuple]:
    countries = [*EDGE_CASE_STRINGS, "GB", "DE", "GR", *(f"C{i}" for i in range(30))]
    rows = []
    for trial_id in [*range(-2, 300), MAX_LONG]:
        seconds = rng.choice([0, 0, 0, -1, None, MAX_INT, *rng.sample(range(9000), 9)])
        payments = rng.choice(
            [None, -1, 0, 1] + [2 if (seconds or 0) > 3000 else 0] * 5
        )
        period = rng.choice([1, 1, 1, 6, 6, 12, None])
        chapters = rng.randint(0, 5)
        rows.append(
            (trial_id, rng.choice(countries), period, payments, chapters, seconds)
        )
    return rows


def _gym_results(rng: random.Random) -> list[tuple]:
    rows = []
    for competitor_id in range(80):
        weight = rng.randint(55, 110)
        gender = rng.choice(["M", "M", "M", "F", "F", "f", "", None])
        age = rng.choice([None, *range(18, 45)])
        reps = weight // 2 + rng.randint(0, 9)
        rows.append((competitor_id, gender, age, rng.randint(150, 195), weight, reps))
    return rows + [(MAX_LONG - i, *row[1:]) for i, row in enumerate(rows[:6])]


def _course_views(rng: random.Random) -> list[tuple]:
    monday = dt.datetime(2024, 7, 1)
    timestamps = [
        None,
        monday,
        monday - dt.timedelta(microseconds=1),
        dt.datetime(2024, 3, 10, 2, 30),
    ]
    rows = [
        (
            rng.choice([None, -7, MAX_LONG, *range(30), *[77] * 15]),
            rng.choice([None, -2, MAX_LONG, *range(1, 9)]),
            rng.choice(
                [None, NAN, -0.1, 1.5, 0.0, 1.0, *(n / 16 for n in range(1, 16))]
            ),
            rng.choice(timestamps),
        )
        for _ in range(400)
    ]
    return rows + rows[:10] + [(1, 3, 0.5, monday), (500, 3, NAN, monday)]


def _csv_lines() -> list[tuple]:
    view_header, house_header, trial_header = (
        ",".join(SCHEMAS[name])
        for name in ("chapter_views", "house_sales", "free_trials")
    )
    view_lines = [
        "1,2024-01-05,false,CARD,US,1,1,3,10,2,1",
        '"2","2024-02-29","TRUE","a,""b""","", "x",,,,,',
        '"2","2024-02-29","TRUE","a,""b""","",,,,,,-0',
        ",,,,,,,,,,",
        "3,2023-02-29,false,CARD,US,1,1,3,10,2,1",
        "3,2024-1-5,false,CARD,US,1,1,3,10,2,1",
        "3,2024-01-05,yes,CARD,US,1,1,3,10,2,1",
        *(
            f"3,2024-01-05,false, CARD ,US,1,1,{age},10,2,1"
            for age in ("+3", " 3", "3.0", "\u0663", "007")
        ),
        f"{MAX_LONG},2024-01-05,false,CARD,US,1,1,{MAX_INT + 1},10,2,1",
        f"{MAX_LONG + 1},2024-01-05,false,CARD,US,1,1,3,10,2,1",
        '4,2024-01-05,false,"CARD,US,1,1,3,10,2,1',
        '4,2024-01-05,false,CA"RD,US,1,1,3,10,2,1',
        '4,2024-01-05,false,"CA"RD,US,1,1,3,10,2,1',
        "4,2024-01-05",
        '"x",' * 5000,
        view_header,
        "",
        None,
    ]
    house_lines = [
        csv_line(sale(1, price="1.2e+06")),
        csv_line(sale(2, price=5.5)),
        csv_line(sale(2, price=None)),
        csv_line(sale(2, price="NaN")),
        csv_line(sale(3, price="1e999")),
        csv_line(sale(9000)),
        csv_line(sale(9000, bedrooms=9)),
        csv_line(sale(9001, sale_date=None)),
        csv_line(sale(9002, floors=".5")),
    ]
    trial_lines = [
        "7,US,1,0,2,30",
        "7,US,1,2,2,30",
        "7,US,1,x,2,30",
        ",US,1,1,1,1",
        '8,"",,,,',
    ]
    mixed_type_lines = [
        'small,"large,one",real,flag,day,moment,text,',
        "1,1,1,true,2024-02-29,2024-02-29 23:59:59,1,",
        f"-{MAX_INT + 1},{MAX_INT + 1},{MAX_LONG + 1},FALSE,,2024-03-10 02:30:00,true,",
    ]
    return build_csv_line_rows(
        [
            ("chapter_views", "part-r-0.csv", [view_header, *view_lines]),
            ("chapter_views", "part-r-0.csv", ["other,header", *view_lines[:2]]),
            ("chapter_views", "part-r-headless.csv", view_lines[:1] * 2),
            ("chapter_views", "PART-R-1.csv", [view_header, view_lines[0]]),
            (
                "chapter_views",
                "part-r-1.csv.tmp",
                [view_header, view_lines[0], "broken"],
            ),
            ("house_sales", "a.csv", [house_header, *house_lines]),
            ("free_trials", "bad-header.csv", ['"open', "9,DE,6,1,0,0", ""]),
            ("free_trials", "no-header.csv", [None, "10,GR,6,1,0,0"]),
            ("free_trials", "a.csv", [trial_header, *trial_lines]),
            ("mixed", "a.csv", mixed_type_lines),
            ("late_hour", "a.csv", ["moment", "2024-01-01 24:00:00"]),
            ("header_only", "a.csv", ["a,b"]),
        ]
    )


def _embeddings(rng: random.Random) -> list[tuple]:
    def sample_vector(mean: float) -> list[float]:
        return [rng.gauss(mean, 1) for _ in range(64)]

    vectors = [(sample_vector(0.2 * label), label) for label in [0, 1, 2] * 8 + [-9]]
    vectors += [
        vectors[0],
        (sample_vector(0.3), None),
        (None, 0),
        ([], 1),
        (sample_vector(0)[:63], 2),
    ]
    vectors += [
        ([invalid_value, *sample_vector(0)[1:]], 5)
        for invalid_value in (None, NAN, INF)
    ]
    return [(vec_id, *vector) for vec_id, vector in enumerate(vectors)]
