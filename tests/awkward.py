"""Small edge-case tables with frequent nulls, ties, duplicates, invalid codes and malformed fields.

All data is synthetic, including the deliberately corrupted CSV text.
"""

import datetime
import math
import random

from airledger.schemas import DELAY_CAUSES, FLIGHTS
from tests.support import DEFAULT_FLIGHT, make_file_line_rows, make_report

AIRLINES = [
    ("AA", "Alpha Air"),
    ("BB", 'Beta "Blue", Inc.'),
    ("07", None),
    ("ZZ", "x" * 101),
]
AIRPORTS = [
    ("LAX", "Lakeside", "Lake", "CA", "Norland", 33.5, -118.0),
    ("SFO", "São Fóo", None, "CA", "Norland", None, None),
    ("JFK", None, "Jay", "New State", None, 40.0, -73.0),
    ("01234", "Numbered", "Nil", None, "Norland", 0.0, 0.0),
    ("END", "Dead End", "End", "NV", "Norland", 1.0, 1.0),
    ("NIL", "No Flights", "Nil", "NV", "Norland", 2.0, 2.0),
]

_COLUMN_VALUE_CHOICES = {
    "year": [2015] * 8 + [2014, 2016],
    "month": [1, 1, 1, 2, 2, 4, 7, 9, 10, 11, 12, 13],
    "day": [1, 1, 1, 2, 30],
    "airline": ["AA"] * 4 + ["BB", "BB", "07", "aa", "AA ", ""],
    "flight_number": [1, 2, 3],
    "tail_number": ["N1", "N1", "N2", "", "✈" * 10, "N" * 11],
    "origin_airport": ["LAX"] * 6 + ["SFO", "JFK", "01234", "1234", "lax", "TOOLONG"],
    "destination_airport": ["SFO"] * 4 + ["LAX", "JFK", "END", "SFO "],
    "scheduled_departure": [5, 600, 600, 900, 1230, 2359],
    "scheduled_time": [45.0, 90.0, 300.0],
    "distance": [100.0, 337.0, 2475.0],
    "cancelled": [0] * 8 + [1],
    "cancellation_reason": [None] * 12 + ["A", "B", "C", "D", "a", "XY"],
}

FLIGHT_FILES = {
    "flights_plain.csv": "\n".join(
        [
            "YEAR,MONTH,DAY,AIRLINE,FLIGHT_NUMBER,ORIGIN_AIRPORT,DESTINATION_AIRPORT,DEPARTURE_DELAY,CANCELLED,TAIL_NUMBER",
            "2015,1,1,AA,1,LAX,SFO,5,0,N1",
            "2015,1,1,AA,1,LAX,SFO,5,0,N1",
            "",
            "   ",
            '2015.0,0012, 3 ,"BB",+7,01234,"LAX",-2.50,1.000,"say ""hi"", N2"',
            "40000,1.5,12.,NA,9223372036854775808,N/A,NULL,NaN,.5, N3 ",
            '1e3,١٢,--1,"",9223372036854775807,lax,"NA",15d,"1,204",na',
            "2015,2",
            ",,,,,,,,,",
            "#2015,2,3,AA,4,LAX,SFO,Infinity,0,back\\slash,surplus,fields",
            "2015,2,3,AA,5,LAX,SFO,0,0,𝒩𝒩𝒩𝒩𝒩𝒩𝒩𝒩𝒩𝒩",
        ]
    ),
    "flights_shuffled.csv": "\n".join(
        [
            '"Remarks, long",Destination_Airport,"airline",Origin_Airport,flight_number,AIRLINE,cancelled,distance,'
            f"arrival_delay,departure_delay,{','.join(DELAY_CAUSES)},month",
            f'"{"gate, swap " * 2000}",SFO,AA,LAX,8,ignored,0.0,337,20,18,1,2,3,4,10,3',
            "none,SFO,AA,LAX,9,ignored,0,337,20,late,1,2,3,4,10,3",
            "none,SFO,AA,LAX,ten,ignored,0, 337.5 ,20,18,1,2,3,4,10,3",
        ]
    ),
    "flights_header_only.csv": "airline,flight_number,origin_airport,destination_airport",
}
CODE_FILES = {
    "airlines.csv": 'Airline,IATA_CODE\nAlpha Aérea,AA\n"Beta ""Blue"", Inc.",BB\nNA,07\n',
    "airports.csv": "iata_code,airport,city,state,latitude\n"
    "LAX,Lakeside,Lake,CA,33.5\nSFO, Bay ,,CA,north\n01234,N,C,NV",
}

_VALID_DELIVERY = {
    "flights.csv": "airline,flight_number,origin_airport,destination_airport,year\nAA,1,LAX,SFO,2015\n\nNA,2,LAX,,",
    "airlines.csv": "iata_code,airline\nAA,Alpha\naa,Lower",
    "airports.csv": "IATA_CODE,AIRPORT,CITY,STATE\nLAX,Lakeside,Lake,NULL\nSFO,Bay,Bay,CA\nAA,Twin,Twin,CA",
}
_FLIGHT_HEADER = _VALID_DELIVERY["flights.csv"].partition("\n")[0]

# Each entry is (expected rejection reason, file overrides applied to the valid delivery).
DELIVERIES = [
    (None, {}),
    (None, {"notes.txt": "iata_code\nX\nX"}),
    (None, {"flights.csv": "airline\nAA"}),
    ("no_data", {"airlines.csv": None}),
    (
        "no_data",
        {
            "flights.csv": f"{_FLIGHT_HEADER}\n  ",
            "airlines.csv": "iata_code,airline\nLONG,Long",
        },
    ),
    ("no_data", {**dict.fromkeys(_VALID_DELIVERY), "Flights.csv": "stray"}),
    ("bad_value", {"flights.csv": f"{_FLIGHT_HEADER}\nXX,1,LAX,SFO,99999"}),
    ("bad_value", {"airlines.csv": "iata_code,airline\nAA,\nAA ,Padded"}),
    (
        "null_value",
        {"airlines.csv": "iata_code,airline\nAA,Alpha\nNA,Nameless\n,Nameless"},
    ),
    ("null_value", {"airlines.csv": "airline\nAlpha"}),
    ("null_value", {"airports.csv": "iata_code,city\nLAX,Lake\nLAX,Lake"}),
    (
        "repeated_code",
        {"airlines.csv": 'iata_code,airline\nBB,Beta\n"BB",Other\nBB,Beta'},
    ),
    ("orphan", {"flights.csv": f"{_FLIGHT_HEADER}\nAA,1,LAX,sfo,2015"}),
]


def _generate_flight(rng: random.Random) -> dict:
    row = {
        column: rng.choice(values) for column, values in _COLUMN_VALUE_CHOICES.items()
    }
    row |= {cause: float(rng.choice([0, 0, 3, 10, 25])) for cause in DELAY_CAUSES}
    row["departure_delay"] = float(rng.randint(-10, 60))
    row["arrival_delay"] = min(row["departure_delay"] + rng.randint(-15, 15), 70.0)
    return {column: value for column, value in row.items() if rng.random() > 0.04}


def _generate_flights(rng: random.Random) -> list[dict]:
    rows = [_generate_flight(rng) for _ in range(900)]
    hot_key_row = (
        dict.fromkeys(FLIGHTS, 0)
        | DEFAULT_FLIGHT
        | {"tail_number": "N1", "cancellation_reason": None, "distance": 337}
    )
    unknown_status_row = DEFAULT_FLIGHT | {"airline": "NN", "cancelled": None}
    cancelled_row = DEFAULT_FLIGHT | {
        "airline": "XX",
        "origin_airport": "XXX",
        "cancelled": 1,
        "weather_delay": 0.0,
    }
    rows += (
        [hot_key_row] * 450
        + [unknown_status_row] * 2
        + [cancelled_row, {}, DEFAULT_FLIGHT | {"month": 3, "flight_number": None}]
    )
    rng.shuffle(rows)
    return rows


def _generate_reports(rng: random.Random) -> list[dict]:
    payloads = [
        dict.fromkeys(DEFAULT_FLIGHT) | _generate_flight(rng) for _ in range(200)
    ]
    payloads += [
        *rng.choices(payloads, k=40),
        {"departure_delay": 0.0},
        {"departure_delay": -0.0},
    ]
    report_ids = rng.sample(range(10_000), len(payloads))
    return [
        make_report(report_id, rng.randrange(12) * 1400, rng.randint(1, 3), **payload)
        for report_id, payload in zip(report_ids, payloads)
    ]


def make_monthly_rows(
    name: str, values: list, end_month: datetime.date = datetime.date(2015, 12, 1)
) -> list[tuple]:
    """Build time series rows with one value per month, ending at ``end_month`` inclusive."""
    end = end_month.year * 12 + end_month.month
    return [
        (name, datetime.date(m // 12, m % 12 + 1, 1), y)
        for m, y in zip(range(end - len(values), end), values)
    ]


def _generate_series(rng: random.Random) -> list[tuple]:
    seasonal = [
        round(200 + t + 60 * math.sin(t * math.pi / 6) + rng.gauss(0, 5))
        for t in range(60)
    ]
    rows = [
        *make_monthly_rows("seasonal", seasonal),
        *make_monthly_rows(
            "seasonal with a null", [*seasonal[:20], None, *seasonal[21:]]
        ),
        *make_monthly_rows("just two years", seasonal[-27:]),
        *make_monthly_rows("constant", [0.1] * 40),
        *make_monthly_rows("all null", [None] * 30),
        *make_monthly_rows("line", [3.0 * t for t in range(-10, 30)]),
        *make_monthly_rows("huge", [1e9 + rng.randint(-50, 50) for _ in range(20)]),
        *make_monthly_rows("one year", [rng.randint(80, 120) for _ in range(12)]),
        *make_monthly_rows("three months", [5, 9, 2, 4, 4, 4]),
        *make_monthly_rows("two months", [5, 9, 2, 4, 4]),
        *make_monthly_rows("after the cutoff", [1, 2]),
        *make_monthly_rows("stopped", [50, 55, 52], datetime.date(2013, 5, 1)),
        *make_monthly_rows(
            "runs on", [rng.randint(1, 9) for _ in range(30)], datetime.date(2016, 8, 1)
        ),
        *rng.sample(
            make_monthly_rows("sparse", [rng.randint(1, 6) for _ in range(140)]), 50
        ),
    ]
    return rows + rng.choices(rows, k=30) + [rows[0]] * 200


def tables() -> dict[str, list]:
    """Return the rows for every table in a data directory, keyed by table name."""
    rng = random.Random(7)
    inbox_rows = [
        line
        for delivery_id, (_, overrides) in enumerate(DELIVERIES)
        for line in make_file_line_rows(
            {
                name: text
                for name, text in (_VALID_DELIVERY | overrides).items()
                if text
            },
            delivery_id,
        )
    ]
    return {
        "flights": _generate_flights(rng),
        "airlines": AIRLINES,
        "airports": AIRPORTS,
        "flight_batches": _generate_reports(rng),
        "flights_csv": make_file_line_rows(FLIGHT_FILES)[::-1],
        "codes_csv": make_file_line_rows(CODE_FILES),
        "inbox_csv": inbox_rows,
        "traffic_series": _generate_series(rng),
    }
