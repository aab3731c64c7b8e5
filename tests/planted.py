"""Synthetic workforce data with known attrition drivers, combined with the edge-case tables."""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Iterator
from datetime import date, datetime

from staycast.sources.schemas import PANEL_SCHEMA
from tests.awkward import HEADER, YEARS, make_edge_case_tables

# Additive effect of each site and department on the log odds of resigning.
SITE_EFFECTS = {"007": 1.0, "7": -1.0, "A01": 0.5, "a01": -0.5, "": 0.0, None: 0.0}
DEPARTMENT_EFFECTS = {"製造-120": 0.9, "A": -0.9, "B": 0.4, "C": -0.4, None: 0.0}


def make_synthetic_tables(
    n_positions: int = 1_200, seed: int = 7
) -> dict[str, list[dict]]:
    """Generate records for every input table."""
    rng = random.Random(seed)
    tables = make_edge_case_tables()
    employee_ids = itertools.count(1_000)
    panel_rows = [
        row
        for _ in range(n_positions)
        for row in _simulate_position_history(rng, employee_ids)
    ]
    for row_id, row in enumerate(panel_rows, 10_000):
        employee_key = {"employee_id": row["employee_id"]}
        next_year = row["yr"] + 1
        if row["resigned"]:
            notice = {"exit_type": "resignation", "exit_date": date(next_year, 6, 30)}
            tables["exit_notices"].append(
                {"notice_id": row_id, **employee_key, **notice}
            )
        if next_year >= 2023 and rng.random() < 0.1:
            action = {
                "action_type": "stay_talk",
                "acted_at": datetime(next_year, 1, 15),
            }
            tables["retention_actions"].append(
                {"action_id": row_id, **employee_key, **action}
            )

        observed_row = row | {"resigned": None} if row["yr"] == YEARS[-1] else row
        raw_row = {
            name: None if observed_row[name] is None else f" {observed_row[name]}"
            for name in PANEL_SCHEMA.names
        }
        tables["staff_years"].append({"seq": row_id, **observed_row})
        tables["staff_extracts"].append({"seq": row_id, **raw_row})
    csv_lines = [
        HEADER,
        "1,2023,007,A,4,1,250,0",
        "1,2024,007,A,3,1,250,0",
        "1,2024,7,B,2,9,250,1",
    ]
    for row_id, line in enumerate(csv_lines, 10_000):
        tables["export_lines"].append(
            {"line_id": row_id, "file_name": "east", "line_text": line}
        )
    return tables


def _simulate_position_history(
    rng: random.Random, employee_ids: Iterator[int]
) -> Iterator[dict]:
    """Yield one row per year. A falling rating and rising leave increase the resignation risk."""
    site = rng.choice(list(SITE_EFFECTS))
    department = rng.choice(list(DEPARTMENT_EFFECTS))
    is_vacant = True
    for year in YEARS:
        if is_vacant:
            employee_id = next(employee_ids)
            rating = rng.uniform(2, 4)
            leave_days = rng.randint(20, 60)
        rating_change = rng.gauss(0, 0.5)
        leave_change = rng.randint(-10, 10)
        rating = rating + rating_change
        leave_days = leave_days + leave_change
        trend_effect = 3 * max(-rating_change, 0) + 0.2 * max(leave_change, 0)
        log_odds = (
            SITE_EFFECTS[site] + DEPARTMENT_EFFECTS[department] + trend_effect - 4.2
        )
        is_vacant = rng.random() < 1 / (1 + math.exp(-log_odds))
        yield {
            "employee_id": employee_id,
            "yr": year,
            "site_code": site,
            "department": department,
            "perf_score": rating,
            "leave_days": leave_days,
            "scheduled_days": 250,
            "resigned": int(is_vacant),
        }
