"""Spending categories derived from the merchant category code (MCC)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CodeRules:
    """Exact-match MCC rules, with a fallback category for unmapped or null codes."""

    codes: Mapping[str, tuple[str, ...]]
    fallback: str

    @property
    def categories(self) -> tuple[str, ...]:
        return (*self.codes, self.fallback)

    def category(self, mcc_col: str = "mcc") -> Column:
        """Return the category for the code in ``mcc_col``; never null."""
        matches = [
            F.when(F.col(mcc_col).isin(*codes), name)
            for name, codes in self.codes.items()
        ]
        return F.coalesce(*matches, F.lit(self.fallback))


# MCC mapping for the categories in the curated zone.
CURATION_RULES = CodeRules(
    {
        "Groceries": ("5411", "5422", "5451"),
        "Dining": ("5812", "5813", "5814"),
        "Transportation": ("4111", "4121", "4131"),
    },
    fallback="Other",
)

# MCC mapping for the labels used by views, features and predictions.
MODEL_LABELS = CodeRules(
    {"grocery": ("5411", "5912"), "transport": ("4121",), "restaurant": ("5812",)},
    fallback="other",
)
