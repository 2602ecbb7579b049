"""Synthetic edge-case rows for the input tables.

Office 1 has dirty data, 2 has a single day, 3 has no valid rows, 4 has only a forecast horizon,
5 has constant counts, 6 has two equally good level shift candidates, and -7 has extreme values.
"""

from datetime import date, datetime
from math import inf, nan

from tests.support import UPLOADED_AT, build_reports

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
BOM = "\N{BYTE ORDER MARK}"
HEADER = "date\tday_of_week\tbrand\tcnt"

REGISTRATIONS = [
    *build_reports(
        (1, 0, 2, 1, 10),
        (1, 0, 3, 2, 20),
        (1, 0, 2, 1, 11),
        (1, 0, 2, 1, -5),
        (1, 0, None, 1, 99),
        (1, 2, 2, 8, 0),
        (1, 2, 2, 9, 0),
        (1, 3, 0, 1, 1),
        (1, 3, 8, 1, 1),
        (1, 3, 3, None, 1),
        (1, 3, 3, 99, 1),
        (1, 3, 3, 1, None),
        (1, 4, None, None, None),
        (1, 9, 7, 10, 5),
        (2, 5, 6, 3, 0),
        (3, 1, None, 1, None),
        (-7, INT_MIN, 1, 1, INT_MAX),
        (-7, INT_MIN, 1, 2, INT_MAX),
        (-7, -1, 4, 2, INT_MIN),
        (-7, INT_MAX, 1, 1, 70_000),
        *((5, day, day % 5 + 1, brand, 0) for day in range(130) for brand in (1, 8)),
        *((6, day, day % 5 + 1, 9, 50 if 30 <= day < 60 else 10) for day in range(90)),
    ),
    (1, 1, 0, 2, 1, 10, UPLOADED_AT),
    (5000, 1, 9, 7, 4, 1, datetime(2018, 4, 15, 23, 59, 59)),
    (5002, 1, 9, 7, 4, 1, datetime(2018, 4, 16)),
    (5001, 1, 9, 7, 4, 8, datetime(2018, 5, 1)),
]

HORIZON_KEYS = [
    (1, "A", 9, 7, 10),
    (1, "A", 9, 6, 1),
    (1, "A", 10, 1, 1),
    (1, "A", 10, 1, 1),
    (1, "A", 10, None, 2),
    (1, "A", 10, 1, 20),
    (1, "A", 11, 2, 3),
    (1, "B", 11, 1, 3),
    (1, "B", 10, 1, 5),
    (1, "B", 12, 5, 2),
    (1, "B", 12, 0, 1),
    (1, "a", 13, 6, 1),
    (2, "B", 6, 1, 3),
    (4, "A", 1, 3, 1),
    (4, "B", 2, 4, 1),
]

RELEASED_COUNTS = build_reports(
    (1, 9, 10, 6),
    (1, 9, 1, 3),
    (1, 10, 1, 4),
    (1, 10, 1, 7),
    (1, 10, 1, -1),
    (1, 10, 2, 2),
    (1, 10, None, 2),
    (1, 10, 20, 2),
    (1, 13, 1, 2),
    (3, 1, 1, None),
    (-7, INT_MAX, 1, INT_MAX),
)

FORECAST_REQUESTS = [
    (-(2**62), 1, 12, 2, None),
    (-3, 1, 0, 1, 0),
    (2**40, 1, 10, 1, 0),
    (2**40 + 1, 1, 10, 99, 0),
    (2**62, 1, 12, 2, 5),
    (2**62 + 1, 4, 2, 1, 5),
]

OUTSIDE_PREDICTIONS = [
    (-100 + i, *row)
    for i, row in enumerate(
        [
            ("odd", 1, 10, 1, nan),
            ("odd", 1, 10, 1, None),
            ("odd", 1, 10, 1, -inf),
            ("odd", 1, 10, 1, 1e9),
            ("odd", 1, 10, 1, -0.9),
            ("odd", 1, 10, 1, 3.0),
            ("Odd", 1, 10, 1, 5.9),
            ("odd", 1, 10, 99, 999_999_999.9),
            ("odd", 1, 10, INT_MIN, 1.0),
            ("odd", 1, 12, 2, -1.0),
            ("odd", -7, INT_MAX, 1, 0.0),
            ("odd", -7, INT_MIN, 1, 2.5),
        ]
    )
]

OVERRIDE_RULES = [
    (-9, -7, None, INT_MIN, INT_MAX, 1, None),
    (-8, -7, 1, INT_MAX, INT_MAX, 2, "last day"),
    (-7, 1, 1, 10, 10, 3, "specific but older"),
    (-6, 1, None, 0, 11, 0, "general but newer"),
    (-5, 1, 2, 13, 11, 4, "reversed"),
    (-4, 1, 2, 12, 12, None, "no count"),
    (-3, 1, 2, 12, 12, -1, "negative"),
]

MONTHLY_VOLUMES = [
    (1, 2012, 3, 100.0, 1),
    (1, 2012, 3, 100.0, 1),
    (1, 2012, 11, -40.0, None),
    (1, 2013, 1, nan, 1),
    (1, 2013, 13, 5.0, 1),
    (1, INT_MAX, 1, 5.0, 1),
    (2, 2013, 1, inf, 1),
    (5, 2013, 1, 0.0, 1),
    (5, 2013, 4, 7.5, 1),
    (5, 2099, 12, 9.0, 1),
]

WEATHER_DAYS = [
    (-1, 1, " 2013-1-1  ", None, inf, 10.0, " SunnY Été ", None),
    (-1, 1, " 2013-1-1  ", None, inf, 10.0, " SunnY Été ", None),
    (-2, 1, "2013-01-01", 5.0, 1.0, 0.0, "rain", "older"),
    (-3, 1, "2013-01-08", nan, 0.0, -1.0, "  ", None),
    *(
        (-10 - i, 1, date_str, 1.0, 1.0, 1.0, None, None)
        for i, date_str in enumerate(
            [
                "2013-02-30",
                "1899-12-31",
                "1900-1-1",
                "2013-01-09\n",
                "\t2013-01-09",
                "２013-1-9",
                "",
            ]
        )
    ),
]

# These file contents are intentionally malformed.
FILES = [
    (
        "history",
        f"{BOM}\r\n\n{HEADER}\r\n1\t2\t3\t-4\r\n1\t2\t3\t4\r\r\n{HEADER}\n5\t6\t7\t008\r",
    ),
    (
        "history",
        f"{HEADER}\n1\t2\t3\n1\t2\t3\t\n1\t2\t3\t+4\n1\t2\t3\t1234567890\n \n1\r\t2\t3\t4",
    ),
    ("history", f"{BOM}{BOM}{HEADER}\n1\t2\t3\t4"),
    ("history", HEADER),
    ("history", "\n\r\n"),
    ("history", None),
    ("History", f"{HEADER}\n1\t2\t3\t4"),
    ("horizon", f"{HEADER}\n1\t2\t3"),
    ("horizon", "date\tday_of_week\tbrand\n1\t2\t３\n1\t2\t3 \n999999999\t-0\t3"),
    ("released", f'date\tbrand\tcnt\n1\t2\t3\n{BOM}1\t2\t3\n1\t2\t3\n"1"\t2\t3\n\0'),
    ("result", "12\t2\t0\n0\t1\t1\n10\t1\t1\n10\t99\t1\n12\t2\t0"),
    ("result", "date\tbrand\tcnt\n12\t2\t1\n12\t2\t2\n10\t1\t-1\n77\t1\t1"),
    ("result", ""),
    (
        "volumes",
        'x,"month",year,sale_quantity\n"a,""b""",1,"2013",""\n,2,2013,-1.50\na"b,3,2013,1',
    ),
    (
        "volumes",
        "year,month,sale_quantity\n2013,1,1.\n2013,-1,1\n2013, 1,1\n2013,1,1,\n2013,1,1e3",
    ),
    (
        "volumes",
        'year,month,sale_quantity,note\n2013,5,7,"' + 'long ""quoted"", ' * 5000 + '"',
    ),
    ("volumes", "year,month,sale_quantity\n" + "," * 50_000),
    ("volumes", "year,month,year,sale_quantity\n2013,1,2013,5"),
    ("volumes", 'year,month,sale_quantity,"\n2013,1,5,x'),
]

EDGE_CASE_ROWS = {
    "registrations": REGISTRATIONS,
    "horizon_keys": HORIZON_KEYS,
    "released_counts": RELEASED_COUNTS + RELEASED_COUNTS[:3],
    "forecast_requests": FORECAST_REQUESTS,
    "outside_predictions": OUTSIDE_PREDICTIONS,
    "override_rules": OVERRIDE_RULES,
    "monthly_volumes": MONTHLY_VOLUMES,
    "weather_days": WEATHER_DAYS,
    "inbox_files": [
        (-i, 1, kind, "odd", body, UPLOADED_AT) for i, (kind, body) in enumerate(FILES)
    ],
    "work_calendar": [],
    "special_days": [
        (date(2013, 1, 8), " ONE-OFF "),
        (date(2013, 1, 8), "one-off"),
        (date(2013, 1, 8), "Été"),
        (date(2013, 1, 9), "  "),
        (date(2013, 1, 9), None),
    ],
    "lineitem": [],
    "part": [],
    "supplier": [
        (-2, " é", None, 0.0),
        (-1, " é", 1, 0.0),
        (-3, None, 1, 0.0),
        (-4, "É", 99, 0.0),
    ],
    "nation": [],
    "region": [],
}
