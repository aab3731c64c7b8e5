"""Defaults shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

# False negatives cost more than false positives, so recall is weighted 1.5 times precision.
BETA = 1.5

# Cutoffs are integer thousandths of a score, so tuning and prediction agree at bin boundaries.
SCORE_BINS = 1000
DEFAULT_CUTOFF = 500

# Minimum score for flagging an employee when no cutoff has been tuned.
FLAG_THRESHOLD = 0.5

# Target encoding smoothing: the weight, in rows, of the global rate in each category's rate.
SMOOTHING = 10.0

FOLDS = 5
SEED = 42

# The calendar years for which exit notices are complete.
FIRST_RECORDED_YEAR = 2018
LAST_ENDED_YEAR = 2026

LABEL = "resigned"
PANEL_KEY = ("employee_id", "yr")
CATEGORIES = ("site_code", "department")
HISTORY_INPUTS = ("perf_score", "leave_days", "scheduled_days")
PANEL_VALUES = (*CATEGORIES, *HISTORY_INPUTS, LABEL)


@dataclass(frozen=True)
class Split:
    """A time-based train/validation/test split, defined by each period's inclusive end year."""

    train_end: int = 2022
    valid_end: int = 2023
    test_end: int = 2024

    def __post_init__(self) -> None:
        if not self.train_end < self.valid_end < self.test_end:
            raise ValueError(f"the periods must follow each other: {self}")

    @classmethod
    def testing_on(cls, year: int) -> Split:
        """Test on `year`, validate on the year before it and train on all earlier years."""
        return cls(year - 2, year - 1, year)

    @property
    def train(self) -> Column:
        return col("yr") <= self.train_end

    @property
    def after_train(self) -> Column:
        return col("yr") > self.train_end

    @property
    def valid(self) -> Column:
        return col("yr").between(self.train_end + 1, self.valid_end)

    @property
    def test(self) -> Column:
        return col("yr").between(self.valid_end + 1, self.test_end)
