"""Small input tables with a high rate of edge-case values, ties and duplicates.

All employee records and malformed text are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

EMPLOYEE_IDS = [-3, 0, *range(1, 45), 2**62]
YEARS = list(range(2018, 2026))
SITES = [
    "007",
    "7",
    "A01",
    "a01",
    "A01 ",
    "",
    None,
    "北02",
    'x,"y"',
    "a\r\nb",
    "\\N",
    "NONE",
]
DEPARTMENTS = ["製造-120"] * 5 + [
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "a",
    " A",
    "",
    None,
    "gone/../x",
]
RATINGS = [
    1.0,
    2.5,
    3.0,
    3.0,
    3.45,
    3.9,
    5.0,
    0.0,
    -0.0,
    7.5,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
LABELS = [0, 0, 0, 1, 1, None, 2]
SCORES = [
    0.0,
    0.1,
    0.29,
    0.3,
    0.4999,
    0.5,
    0.5,
    0.57,
    0.999,
    1.0,
    1.0,
    -1.0,
    57.0,
    None,
    math.nan,
]

PADDING = ["", "", "", " ", "\t", "\xa0", "\u3000", "\u2028", "\x85", "\u200b"]
INTEGERS = [
    "7",
    "007",
    "+7",
    "-1",
    "0",
    "250",
    "7.0",
    "７",
    "",
    "n/a",
    "1" * 20,
    "1_0",
    None,
]
DECIMALS = [
    "3.5",
    "+3.",
    ".5",
    "-1e2",
    "1e999",
    "NaN",
    "Infinity",
    "3,5",
    "3.5d",
    "0x1p3",
    None,
]
HEADER = (
    "employee_id,yr,site_code,department,perf_score,leave_days,scheduled_days,resigned"
)


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate records for every input table."""
    rng = random.Random(seed)

    def generate_rows(
        n: int, id_col: str, with_duplicates: bool = True, **value_pools
    ) -> list[dict]:
        rows = [
            {
                id_col: i,
                **{name: rng.choice(pool) for name, pool in value_pools.items()},
            }
            for i in range(n)
        ]
        rows += rng.choices(rows, k=n // 10 if with_duplicates else 0)
        return rng.sample(rows, len(rows))

    def add_padding(texts: list) -> list:
        return [t and rng.choice(PADDING) + t + rng.choice(PADDING) for t in texts * 8]

    # Timestamps exactly 365 days apart, at year and week boundaries, and in a daylight saving gap.
    base_times = [
        datetime(2024, 1, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 12, 31, 23, 59),
    ]
    timestamps = [
        base_time + timedelta(days=365 * years, microseconds=offset_us)
        for base_time in base_times
        for years in (-1, 0, 1, 2)
        for offset_us in (-1, 0, 0, 1)
    ]
    nullable_ids = [*EMPLOYEE_IDS, None]
    shared_pools = {
        "site_code": SITES,
        "department": DEPARTMENTS,
        "perf_score": RATINGS,
        "leave_days": [0, 3, 10, 29, 70, -1, 300, None],
        "scheduled_days": [250, 250, 100, 0, -5, None],
        "resigned": LABELS,
    }
    return {
        "staff_years": generate_rows(
            650,
            "seq",
            employee_id=EMPLOYEE_IDS,
            yr=YEARS,
            **shared_pools,
            manager_id=[*EMPLOYEE_IDS[:20], 999, None],
            job_family=["analyst", "Analyst", "", None],
            job_grade=[1, 2, 3, None],
            tenure_years=[-1, 0, 1, 2, 5, 30, None],
            monthly_pay=[0, -10, 100, 100, 101, 250, 4000, None],
            overtime_hours=[0.0, 250.0, 250.5, 400.0, math.nan, math.inf, None],
            training_hours=[None],
            commute_km=[0.1, 0.1, None],
            remark=[None, None, "x" * 12_000],
            loaded_at=timestamps,
        ),
        "staff_extracts": generate_rows(
            900,
            "seq",
            employee_id=add_padding(
                [str(employee_id) for employee_id in EMPLOYEE_IDS] + INTEGERS
            ),
            yr=add_padding(
                [str(year) for year in YEARS] * 2 + ["2021年", "+2020", str(-(2**63))]
            ),
            site_code=add_padding(SITES),
            department=add_padding([*DEPARTMENTS, "NaN", "n/a"]),
            perf_score=add_padding([*DECIMALS, "", "1.7e308", "-1.7e308"]),
            leave_days=add_padding(INTEGERS),
            scheduled_days=add_padding(INTEGERS),
            resigned=add_padding(["0", "0", "0", "1", "1", "01", "Y", "", None]),
            remark=["\U0001f600", "\uffee", None],
            received_at=timestamps,
        ),
        "export_lines": _export_lines(rng),
        "panel_changes": generate_rows(
            160,
            "change_id",
            employee_id=[*EMPLOYEE_IDS[:12], 777, None],
            yr=[*YEARS[2:], 2027, None],
            op=["upsert"] * 4 + ["delete"] * 3 + ["UPSERT", None],
            **shared_pools,
            changed_at=timestamps[:4],
            received_at=timestamps,
        ),
        "timesheets": generate_rows(
            900,
            "sheet_id",
            employee_id=[*EMPLOYEE_IDS[:25], 777, None],
            department=DEPARTMENTS,
            month_start=[
                date(2024 + month // 12, month % 12 + 1, 1) for month in range(18)
            ],
            leave_days=[0, 0, 1, 3, 6, 8, 11, 20] * 3 + [-1, None],
            scheduled_days=[20] * 20 + [12, 2**31 - 1, 0, None],
            received_at=timestamps,
        ),
        "outside_scores": generate_rows(
            900,
            "score_id",
            scorer=["vendor"] * 9 + ["Vendor"] * 5 + ["manager"] * 5 + [""],
            employee_id=[*EMPLOYEE_IDS, 777],
            yr=YEARS[4:],
            site_code=SITES,
            department=DEPARTMENTS,
            score=SCORES,
            resigned=LABELS,
            scored_at=timestamps,
            received_at=timestamps,
        ),
        "exit_notices": generate_rows(
            130,
            "notice_id",
            employee_id=[*nullable_ids, 888],
            site_code=SITES,
            department=DEPARTMENTS,
            exit_type=["resignation"] * 5 + ["Resignation", "retirement", None],
            exit_date=[date(year, 12, 31) for year in range(2019, 2027)]
            + [date(2026, 1, 1), None],
            noticed_at=timestamps,
            received_at=timestamps,
        ),
        "retention_actions": generate_rows(
            70,
            "action_id",
            with_duplicates=False,
            employee_id=nullable_ids,
            action_type=["stay_talk", "stay_talk", "bonus", "BONUS", "", None],
            action_cost=[0, 500, -200, None],
            acted_at=[*timestamps, None],
        ),
        "employees": generate_rows(
            42,
            "employee_id",
            with_duplicates=False,
            hire_date=[date(year, 12, 31) for year in (2010, 2018, 2021, 2027)]
            + [None],
            birth_year=[1900, 1984, 1995, 2030, None],
            sex=["F", "M", "", None],
            education=["bachelor", None],
            hire_channel=["agency", "referral", None],
        ),
        "retention_trial": generate_rows(
            200,
            "draw_id",
            employee_id=nullable_ids,
            yr=YEARS[4:],
            arm=["none"] * 4 + ["bonus", "bonus", "stay_talk", "BONUS", "", None],
            drawn_at=timestamps,
        ),
        "sites": [
            {"site_code": code, "site_name": f" {code}, 廠"}
            for code in ("007", "A01", "")
        ],
        "departments": [
            {"department": department, "parent_department": parent}
            for department, parent in {
                "製造-120": "D",
                "D": "A",
                "A": "B",
                "B": "C",
                "C": "A",
                "E": "E",
                "F": "unstaffed",
                "unstaffed": "closed",
                "": None,
            }.items()
        ],
    }


def _export_lines(rng: random.Random) -> list[dict]:
    headers = {
        "plain.csv": HEADER,
        "marked.csv": "\ufeff"
        + ",".join(f'"{name.upper()}"' for name in HEADER.split(",")),
        "swapped.csv": HEADER.replace("employee_id,yr", "yr,employee_id"),
        "remarks.csv": HEADER + ",remark",
        "lacking.csv": HEADER.removesuffix(",resigned"),
        "doubled.csv": HEADER + ",YR",
        "unclosed.csv": '"' + HEADER,
        "dotted.csv": HEADER.replace("employee_id", "employee_\u0130d"),
        "headless.csv": "",
    }
    body = [
        "1,2020,007,A,3.5,3,250,0",
        "1,2020,007,A,3.5,3,250,0",
        '"+2","2021","x,""y""", 製造\u3000,-1e2,,"",1',
        "3,2022,,,,,,",
        '4,2020,7,A,3.5,3,250,0,"' + 'long ""remark"", ' * 2_000 + '"',
        "5,2020,7,A,3.5,3,250",
        '6,"2020,7,A,3.5,3,250,0',
        '7,2020,7,A"B,3.5,3,250,0',
        '8,2020,"7"x,A,3.5,3,250,0',
        ",2020,7,A,3.5,3,250,0",
        "9,2020,7,A,NaN,3,250,0",
        "10,2020,7,A,3.5,3.0,250,0",
        "11,2020,7,A,3.5,3,250,2",
        "\ufeff12,2020,7,A,3.5,3,250,0",
        HEADER,
        "",
        " ",
    ]
    lines = [(name, text) for name in headers for text in body]
    ordered_lines = [*headers.items(), *rng.sample(lines, len(lines))]
    return [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for line_id, (name, text) in enumerate(ordered_lines)
    ]
