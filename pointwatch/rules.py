"""Threshold rules: who is counted, over which window, and when they are flagged."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rule:
    """A trailing-window rule.

    kind       label used in reports ('driver' or 'plate')
    keys       columns that identify the subject
    date_col   offence date column (DATE)
    weight_col column summed per record; None counts each record once
    months     window length in calendar months
    threshold  total at which a subject is flagged
    warn_from  lowest total of the warning band (just below the threshold)
    """

    kind: str
    keys: tuple[str, ...]
    date_col: str
    weight_col: str | None
    months: int
    threshold: int
    warn_from: int

    def with_params(self, months: int | None = None, threshold: int | None = None) -> Rule:
        return replace(
            self,
            months=self.months if months is None else months,
            threshold=self.threshold if threshold is None else threshold,
        )


# Licence points: 11 or more points in 24 months; warning from 8 points.
DRIVER_RULE = Rule("driver", ("license_id",), "violation_date", "points", 24, 11, 8)

# Camera tickets: 16 or more tickets in 12 months per plate; warning from 14.
PLATE_RULE = Rule("plate", ("plate_state", "plate"), "issue_date", None, 12, 16, 14)

# Evaluation dates of the stock monthly run.
AS_OF = "2025-11-30"
PREVIOUS_AS_OF = "2025-10-31"
# The previous run saw only the deliveries up to this batch.
PREVIOUS_MAX_BATCH = 2
