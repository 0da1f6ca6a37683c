"""The greedy assignment of ``assignment`` over many employees' days at once.

Rounds, matching and scores follow ``assignment.assign_run`` and ``reassign_run``,
which state the rules for a single run of days; a test keeps both equal.  Here each
round settles and rescores days of all runs together, in arrays: one row a day, or
one a punch and shift.
"""

from __future__ import annotations

import numpy as np

from shiftwise.config import Params
from shiftwise.operators import assignment, scoring

NONE = np.iinfo(np.int64).min   # no punch
LATE = np.iinfo(np.int64).max
FAR = np.iinfo(np.int32).max
AT_ONCE = 4096                  # days scored together; their arrays fit a core's cache
_IN_NEAR, _IN_FAR, _OUT_NEAR, _OUT_LONG, _OUT_FAR = 1, 2, 4, 8, 16


class Days:
    """Days in order of employee and date, each with its punches.

    ``starts`` has the place of each day's first punch in ``m``, ``first`` and ``last``, and
    their number at the end.  ``run`` numbers the runs of consecutive dates.  ``points`` (a
    row a day, a column a shift) are added to the scores.
    """

    def __init__(self, shifts: list[dict], p: Params, run, starts, m, first, last, sat_off, modal, points=None):
        self.shifts, self.p, n = shifts, p, len(run)
        counts = np.diff(starts)
        # A place before each day's punches stands for none, so that no day is empty.
        at = np.arange(len(m)) + np.repeat(np.arange(1, n + 1), counts)
        self.starts = np.asarray(starts) + np.arange(n + 1)
        size = len(m) + n
        self.m, self.first, self.last = np.zeros(size, np.int64), np.full(size, NONE), np.full(size, NONE)
        self.m[at], self.first[at], self.last[at] = m, first, last
        self.real = np.zeros(size, bool)
        self.real[at] = True
        self.run, self.sat_off, self.modal, self.points = np.asarray(run), sat_off, modal, points
        same = self.run[1:] == self.run[:-1]
        self.has_before, self.has_after = np.r_[False, same][:n], np.r_[same, False][:n]
        self.settled = np.zeros(n, bool)
        self.shift, self.excluded = np.full(n, -1), np.full(n, -1)
        self.came, self.left = np.full(n, NONE), np.full(n, NONE)
        self.score, self.worked, self.round = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        self._shift_columns()

    def _shift_columns(self) -> None:
        p, s = self.p, self.shifts
        self.ws, self.we, self.bs, self.be, self.std = (np.array([x[c] for x in s], np.int64) for c in ("ws", "we", "bs", "be", "std_min"))
        self.night, self.office = (np.array([bool(x[c]) for x in s]) for c in ("is_night", "is_office"))
        order = sorted(range(len(s)), key=lambda i: (s[i]["std_min"], s[i]["shift_code"], s[i]["is_office"]))
        self.rank = np.argsort(order)
        # Which punches a shift may use, for every minute of the axis.
        self.low = int(self.m.min(initial=0))
        minute = np.arange(self.low, int(self.m.max(initial=0)) + 1)[:, None]
        reach = np.where(self.night, min(p.search_after_min, p.night_search_after_min), p.search_after_min)
        inside = (minute >= self.ws - p.search_before_min) & (minute <= self.ws + reach)
        to_in, to_out = np.abs(minute - self.ws), np.abs(minute - self.we)
        self.usable = ((to_in <= p.cand_near_min) * _IN_NEAR + ((to_in <= p.cand_far_in_min) & inside) * _IN_FAR
                       + (to_out <= p.cand_near_min) * _OUT_NEAR
                       + ((minute >= self.we - p.cand_near_min) & (minute <= self.we + p.cand_out_extend_min)) * _OUT_LONG
                       + ((to_out <= p.cand_far_out_min) & inside) * _OUT_FAR).astype(np.uint8)
        # Score curves by minute, from the same functions as single candidates.
        self.zero = int(np.abs(minute).max() + self.we.max(initial=0) + abs(p.missing_side_dev) + 1)
        span = range(-self.zero, self.zero + 1)
        self.in_curve = np.array([int(assignment._in_curve(a)) for a in span], np.int64)
        self.out_curve = np.array([assignment._out_curve(b) for b in span])

    def rescore(self, days: np.ndarray) -> None:
        """Best candidate of each of the days, between its settled neighbours' punches."""
        for i in range(0, len(days), AT_ONCE):
            self._rescore(days[i:i + AT_ONCE])

    def _match(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the in and the out of each day and shift; negative for none."""
        low, high = np.full(len(days), NONE), np.full(len(days), LATE)
        known = self.has_before[days]
        known[known] = self.settled[days[known] - 1]
        low[known] = _either(self.left, self.came, days[known] - 1)
        known = self.has_after[days]
        known[known] = self.settled[days[known] + 1]
        edge = _either(self.came, self.left, days[known] + 1)
        high[known] = np.where(edge == NONE, LATE, edge)
        counts = self.starts[days + 1] - self.starts[days]
        begin = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.starts[days] - begin, counts)
        low, high = np.repeat(low, counts), np.repeat(high, counts)
        first, last, real = self.first[at], self.last[at], self.real[at]
        free = (np.where(real & (first > low) & (first < high), _IN_NEAR | _IN_FAR, 0)
                + np.where(real & (last > low) & (last < high), _OUT_NEAR | _OUT_LONG | _OUT_FAR, 0)).astype(np.uint8)
        can = self.usable[self.m[at] - self.low] & free[:, None]
        place = at.astype(np.int32)[:, None]

        def earliest(kind):
            return np.minimum.reduceat(np.where(can & kind, place, FAR), begin, axis=0)

        def latest(kind):
            return np.maximum.reduceat(np.where(can & kind, place, -1), begin, axis=0)

        came = earliest(_IN_NEAR)
        came = np.where(came == FAR, earliest(_IN_FAR), came)
        came = np.where(came == FAR, -1, came)
        near, far = latest(_OUT_NEAR), latest(_OUT_FAR)
        near = np.where((near >= 0) & (self.m[near] < self.we), latest(_OUT_LONG), near)
        far_enough = (far >= 0) & (came >= 0) & (self.m[far] >= self.m[came] + self.p.cand_out_after_in_min)
        return came, np.where(near >= 0, near, np.where(far_enough, far, -1))

    def _rescore(self, days: np.ndarray) -> None:
        came, left = self._match(days)
        has_in, has_out = came >= 0, left >= 0
        complete = has_in & has_out
        i, o = self.m[came], self.m[left]
        ws, we, bs, be, std = self.ws, self.we, self.bs, self.be, self.std
        a = np.where(has_in, ws - i, self.p.missing_side_dev)
        b = np.where(has_out, o - we, self.p.missing_side_dev)
        i, o = np.clip(i, ws, we), np.clip(o, ws, we)
        o = np.where((bs <= o) & (o < be), bs, o)
        i = np.where((bs <= i) & (i <= be), be, i)
        worked = np.where(complete, o - i - np.where((i < bs) & (o > be), be - bs, 0), 0)
        sc = np.trunc(self.in_curve[a + self.zero] + self.out_curve[b + self.zero]).astype(np.int64)
        on_time = np.where((a >= 0) & (a <= 11), 200, np.where((a >= 12) & (a <= 20), 100, 0))
        sc += np.where((b > 0) & (we - ws < 660), on_time, 0)
        sc += worked + np.where(worked >= std, 270, 0) - np.abs(a) - np.abs(b)
        sc -= np.where((std >= 720) & (std - worked > 15), std, 0)
        sc += np.where(complete & self.night & (b >= 1) & (b <= 10) & (a < 60), self.in_curve[b + self.zero], 0)
        sc -= np.where((a < 0) | (b < 0), scoring.PUNCTUAL_ONE_SIDE, 0) + np.where((a < 0) & (b < 0), scoring.PUNCTUAL_BOTH, 0)
        sc += np.where(self.office & self.sat_off[days][:, None], scoring.OFFICE_SATURDAY_BONUS, 0)
        sc += np.where(self.modal[days], scoring.WEEKLY_MODAL_BONUS, 0)
        sc += np.where(complete & (sc > 499), 10, 0)
        self.all_scores = sc
        if self.points is not None:
            sc = sc + self.points[days]
        key = sc * len(self.shifts) + self.rank
        if len(self.shifts) > 1:
            barred = np.flatnonzero(self.excluded[days] >= 0)
            key[barred, self.excluded[days[barred]]] = NONE
        best, row = key.argmax(axis=1), np.arange(len(days))
        self.shift[days], self.score[days], self.worked[days] = best, sc[row, best], worked[row, best]
        came, left = came[row, best], left[row, best]
        self.came[days] = np.where(came >= 0, self.first[came], NONE)
        self.left[days] = np.where(left >= 0, self.last[left], NONE)

    def add_points(self, whole: np.ndarray, known: np.ndarray) -> None:
        """Keeps what the given scores (where ``known``) have beyond the ones computed here."""
        points, settled, self.settled = np.zeros(whole.shape, np.int64), self.settled, np.zeros(len(self.run), bool)
        for i in range(0, len(self.run), AT_ONCE):
            days = np.arange(i, min(i + AT_ONCE, len(self.run)))
            self._rescore(days)
            points[days] = np.where(known[days], whole[days] - self.all_scores, 0)
        self.points, self.settled = points, settled

    def settle(self) -> None:
        """Settles every open day, the best-scoring ones of each run first."""
        dirty, number = np.flatnonzero(~self.settled), 0
        while len(open_ := np.flatnonzero(~self.settled) if not number else open_[~self.settled[open_]]):
            number += 1
            self.rescore(dirty)
            runs = self.run[open_]
            new = np.r_[True, runs[1:] != runs[:-1]]
            top = np.maximum.reduceat(self.score[open_], np.flatnonzero(new))[np.cumsum(new) - 1]
            tied = open_[self.score[open_] == top]
            # A day that shares punches with the day before, settled in this round, waits.
            last, first = _either(self.left, self.came, tied - 1), _either(self.came, self.left, tied)
            clash = np.r_[False, tied[1:] == tied[:-1] + 1] & self.has_before[tied] & (last != NONE) & (first != NONE) & (last >= first)
            place = np.arange(len(tied))
            waits = (place - np.maximum.accumulate(np.where(clash, 0, place))) % 2 == 1
            done = tied[~waits]
            self.settled[done], self.round[done] = True, number
            near = np.r_[tied[waits], done[self.has_before[done]] - 1, done[self.has_after[done]] + 1]
            dirty = np.unique(near[~self.settled[near]])

    def reassign(self, midnights: np.ndarray, ends: np.ndarray, fixed: np.ndarray, passes: int) -> np.ndarray:
        """Settles ranges that strand a punch anew, without their current shift; returns
        the pass that last did so for each day."""
        again = np.zeros(len(self.run), np.int64)
        gap = assignment.STRANDED_GAP_MIN * assignment._US_MIN
        for k in range(1, passes + 1):
            self.excluded[:] = -1
            last, first = _either(self.left, self.came, slice(None)), _either(self.came, self.left, slice(None))
            after = np.r_[first[1:], NONE]
            between = self.has_after & (last != NONE) & (after != NONE)
            day = np.repeat(np.arange(len(self.run)), np.diff(self.starts))
            lost = self.real & between[day] & (self.first >= last[day] + gap) & (self.first <= after[day] - gap)
            for run in np.unique(self.run[day[lost]]):
                lo, hi = np.searchsorted(self.run, [run, run + 1])
                lists = [[(0, int(f), 0) for f in self.first[self.starts[i] + 1:self.starts[i + 1]]] for i in range(lo, hi)]
                edges = [({"we": int(ends[i] if fixed[i] else self.we[self.shift[i]])},
                          *(None if t == NONE else int(t) for t in (self.came[i], self.left[i]))) for i in range(lo, hi)]
                for a, b in assignment.suspect_ranges(lists, midnights[lo:hi].tolist(), edges):
                    days = np.arange(lo + a, lo + b + 1)
                    days = days[~fixed[days]]
                    self.excluded[days] = self.shift[days]
            chosen = self.excluded >= 0
            if not chosen.any():
                break
            self.settled[chosen], again[chosen] = False, k
            self.settle()
        return again


def _either(one: np.ndarray, other: np.ndarray, at) -> np.ndarray:
    return np.where(one[at] == NONE, other[at], one[at])
