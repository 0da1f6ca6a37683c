"""Run configuration.

Site policy is data: every threshold a rule reads is a field here, applied to
the plan as a literal so Catalyst can fold it.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime


@dataclass(frozen=True)
class Params:
    # Processing window, both ends inclusive.
    window_start: date | None = None
    window_end: date | None = None
    # The moment the run is taken to happen at; selects the pay period.
    as_of: datetime | None = None

    # Punch preparation.
    directed: bool = False          # readers tell in from out
    debounce_s: int = 120           # repeated swipe interval
    min_span_min: int = 60          # shortest in/out span that is a period
    next_day_cutoff_min: int = 360  # punches before 06:00 may close yesterday

    # Matching and scoring windows, minutes from shift start or end.
    search_before_min: int = 300
    search_after_min: int = 1080
    night_search_after_min: int = 840
    known_in_tier1_min: int = 60
    known_in_far_min: int = 330
    cand_near_min: int = 60
    cand_far_in_min: int = 330
    cand_far_out_min: int = 320
    cand_out_extend_min: int = 120
    cand_out_after_in_min: int = 20
    filo_reach_min: int = 360       # first-in/last-out reach beyond the shift
    missing_side_dev: int = 480     # deviation given to a missing punch

    # Whole runs assign shifts by the complete detection score: better shifts, longer runs.
    complete_score: bool = False

    # Leave, maternity and grace.
    tracking_during_leave: bool = False
    maternity_min: int = 60
    maternity_credit_atleast: int = 400
    maternity_window_months: int = 12

    # Overtime and night work.
    ot_min_before: int = 30
    ot_min_after: int = 30
    ot_after_slack: int = 10
    ot_min_rest: int = 30
    ot_round_min: int = 30
    ot_min_piece_h: float = 0.2
    night_round_min: int = 30
    night_snap_from_h: float = 6.5
    night_snap_to_h: float = 8.0
    night_windows: tuple = ((0, 360), (1320, 1800))
    night_premium_codes: tuple = ("NIGHT", "GUARD")
    night_premium_factor: float = 0.3
    night_premium_base: float = 1.5
    night_premium_approve_over_h: float = 4.0

    # Reports.
    weekly_limit_h: float = 48.0
    top_k: int = 10
    stream_late_days: int = 14
    valid_since: date = date(2020, 1, 1)
    max_window_days: int = 45

    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)
