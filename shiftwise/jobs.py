"""Runnable jobs: each takes a SparkSession and a table location.

A job reads the tables it needs from the location, composes the operators
and returns the result DataFrame; writing jobs also persist their output
(see ``shiftwise.sinks``).  ``DEFAULT_RUN`` is the run configuration the jobs
use: the processing window, the run time and site policy.  Whole runs take
their window from the tables instead.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import minute_of_axis
from shiftwise.operators import calendar, closing, detection, facts, lateness, matching, neighbours, overtime, punches
from shiftwise.operators import reports, scope, scoring, shifts, worked
from shiftwise.sources import Tables

DEFAULT_RUN = Params(window_start=date(2025, 3, 1), window_end=date(2025, 4, 29),
                     as_of=datetime(2025, 4, 30, 12, 0))


class Run:
    """Intermediate results of one run over one location, built lazily and
    shared by the jobs that need them (each is a lazy DataFrame, so sharing
    costs nothing until an action)."""

    def __init__(self, spark: SparkSession, location: str, params: Params = DEFAULT_RUN):
        self.spark = spark
        self.t = Tables(spark, location)
        self.p = params

    # -- punches ----------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        t = self.t
        return punches.clean_punches(punches.fit_partitions(t.punches), t.devices, t.employees, self.p)

    @cached_property
    def marked(self) -> DataFrame:
        return punches.mark_debounced(self.clean, self.p)

    @cached_property
    def minutes(self) -> DataFrame:
        return punches.punch_minutes(self.marked)

    @cached_property
    def normalized(self) -> DataFrame:
        return shifts.normalize_shifts(self.t.shifts)

    # -- scope and calendar ----------------------------------------------
    @cached_property
    def grace(self) -> DataFrame:
        return scope.resolve_grace(self.t.employees, self.t.org_units)

    @cached_property
    def day_types(self) -> DataFrame:
        t = self.t
        return calendar.classify_days(t.employees, t.rosters, t.holidays, t.status_history, self.p)

    @cached_property
    def status(self) -> DataFrame:
        return scope.status_on_day(self.t.employees, self.t.status_history, self.p)

    @cached_property
    def maternity(self) -> DataFrame:
        return scope.maternity_windows(self.t.status_history, self.p)

    @cached_property
    def scope(self) -> DataFrame:
        return scope.employee_scope(self.t.employees, self.t.org_units, self.p)

    # -- known-shift path ---------------------------------------------------
    @cached_property
    def pinned(self) -> DataFrame:
        t = self.t
        return matching.pin_known_shifts(t.rosters, t.shifts, t.employees, t.org_units,
                                         t.leave_records)

    @cached_property
    def known(self) -> DataFrame:
        return matching.known_days(self.pinned, self.t.shifts)

    @cached_property
    def known_until_next(self) -> DataFrame:
        """Known days with ``until_m``, the minute of the next day's arrival,
        which belongs to that day."""
        arrivals = matching.match_known_in(self.known, self.minutes, self.p).select(
            "employee_id", F.date_sub("work_date", 1).alias("work_date"), F.col("in_ts").alias("_next"))
        return (self.known.join(arrivals, ["employee_id", "work_date"], "left")
                .withColumn("until_m", minute_of_axis("_next", "work_date")).drop("_next"))

    @cached_property
    def bounds(self) -> DataFrame:
        t = self.t
        todo = scope.exclude_locked_days(scope.expand_pending_days(t.pending, t.employees), t.locks)
        return neighbours.neighbour_bounds(self.known, self.clean, self.normalized, t.rosters,
                                           t.attendance, todo)

    @cached_property
    def filo(self) -> DataFrame:
        """Single-period attendance of known-shift days."""
        return matching.first_in_last_out(self.known, self.minutes, self.p)

    def with_stored_filo(self) -> "Run":
        """The run with ``filo`` written to a folder of its own and read back,
        for jobs that read it in several branches; nothing stays cached."""
        from shiftwise import sinks

        self.__dict__["filo"] = sinks.write_snapshot(self.spark, self.filo, "known_day_periods")
        return self

    @cached_property
    def worked(self) -> DataFrame:
        return worked.worked_minutes(self.filo, self.t.shifts)

    @cached_property
    def published(self) -> DataFrame:
        return worked.publish_hours(self.worked, self.t.locks)

    @cached_property
    def late_detail(self) -> DataFrame:
        t = self.t
        return lateness.late_early_detail(self.filo, t.shifts, self.day_types, t.leave_records,
                                          self.grace)

    @cached_property
    def late_early(self) -> DataFrame:
        return lateness.late_early_minutes(self.late_detail)

    @cached_property
    def eligible(self) -> DataFrame:
        return scope.overtime_eligible(self.t.employees, self.t.org_units)

    @cached_property
    def segments(self) -> DataFrame:
        return overtime.overtime_segments(self.filo, self.t.shifts, self.eligible, self.day_types,
                                          self.p)

    @cached_property
    def pieces(self) -> DataFrame:
        return overtime.overtime_by_band(self.segments, self.t.overtime_bands, self.t.shifts, self.p)

    @cached_property
    def nights(self) -> DataFrame:
        return overtime.night_hours(self.filo, self.t.shifts, self.p)

    @cached_property
    def facts(self) -> DataFrame:
        """Stored attendance periods with all that pay depends on."""
        t = self.t
        return facts.attendance_facts(t.attendance, t.rosters, t.shifts, self.day_types, t.leave_records, self.maternity)

    @cached_property
    def clamped(self) -> DataFrame:
        return facts.clamp_to_overtime_windows(self.facts, self.t.shifts)

    # -- candidate path -------------------------------------------------------
    @cached_property
    def matched(self) -> DataFrame:
        return matching.match_candidate_punches(self.minutes, self.normalized, self.p)

    @cached_property
    def context(self) -> tuple[DataFrame, DataFrame]:
        """Saturdays off per employee and the weekly modal rostered shifts."""
        return scoring.score_context(self.t.employees, self.t.rosters, self.t.shifts)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.candidate_scores(self.matched, self.normalized, self.p, *self.context)

    @cached_property
    def detection(self) -> DataFrame:
        """Complete score of every candidate; known-shift days settle their neighbours."""
        from shiftwise import sinks

        t = self.t
        matched = detection.with_directions(self.matched, self.clean) if self.p.directed else self.matched
        settled = (self.known.join(self.filo.select("employee_id", "work_date", "in_ts", "out_ts"), ["employee_id", "work_date"])
                   .withColumn("is_night", F.col("we") > 1440))
        # Stored, because scoring reads both in several branches.
        matched = sinks.write_snapshot(self.spark, matched, "matched_candidates")
        around = sinks.write_snapshot(self.spark, detection.day_facts(
            self.minutes, matched, settled, self.day_types, t.leave_records, self.p), "day_facts")
        return detection.detection_score(matched, self.normalized, t.shifts, t.employees, t.rosters, t.habit_profiles,
                                         around, self.maternity, self.p)


# ---------------------------------------------------------------------------
# Scope


def processing_window(spark: SparkSession, location: str) -> DataFrame:
    """Date window of a run from the queue and the pay period."""
    r = Run(spark, location)
    return scope.processing_window(r.t.pending, r.p.with_(window_start=None, window_end=None))


def employee_scope(spark: SparkSession, location: str) -> DataFrame:
    """Employees of the window with inherited punch-exempt, guard and
    double-shift flags."""
    r = Run(spark, location)
    return r.scope


def expand_pending_days(spark: SparkSession, location: str) -> DataFrame:
    """Queued days plus the day before, not before hire."""
    r = Run(spark, location)
    return scope.expand_pending_days(r.t.pending, r.t.employees)


def exclude_locked_days(spark: SparkSession, location: str) -> DataFrame:
    """Work set of queued days with locked days removed."""
    r = Run(spark, location)
    return scope.exclude_locked_days(scope.expand_pending_days(r.t.pending, r.t.employees),
                                     r.t.locks)


def lock_report(spark: SparkSession, location: str) -> DataFrame:
    """One message per employee with locked days in the window."""
    r = Run(spark, location)
    return scope.lock_report(r.t.locks, r.t.employees, r.p)


def status_on_day(spark: SparkSession, location: str) -> DataFrame:
    """Status in force and tracking on every employee-day of the window."""
    return Run(spark, location).status


def purge_out_of_service(spark: SparkSession, location: str) -> DataFrame:
    """Leave rows that fall inside employment and on tracked days."""
    r = Run(spark, location)
    return scope.purge_out_of_service(r.t.leave_records, r.t.employees, r.t.status_history)


def resolve_grace(spark: SparkSession, location: str) -> DataFrame:
    """Detector and calculator grace minutes per employee."""
    return Run(spark, location).grace


def maternity_windows(spark: SparkSession, location: str) -> DataFrame:
    """Maternity regime window per employee."""
    return Run(spark, location).maternity


def overtime_eligible(spark: SparkSession, location: str) -> DataFrame:
    """Overtime eligibility per employee."""
    return Run(spark, location).eligible


def remaining_pending(spark: SparkSession, location: str) -> DataFrame:
    """The queue left after a run over the window, written as a new snapshot."""
    from shiftwise import sinks

    r = Run(spark, location)
    left = scope.remaining_pending(r.t.pending, r.t.employees, r.p)
    return sinks.write_snapshot(spark, left, "pending")


# ---------------------------------------------------------------------------
# Calendar and leave


def classify_days(spark: SparkSession, location: str) -> DataFrame:
    """Day type of every employee-day of the window."""
    return Run(spark, location).day_types


def holiday_leave(spark: SparkSession, location: str) -> DataFrame:
    """Leave generated for coded holidays on days without leave."""
    r = Run(spark, location)
    t = r.t
    return calendar.holiday_leave(t.employees, t.holidays, t.rosters, t.leave_records, r.p)


def status_leave(spark: SparkSession, location: str) -> DataFrame:
    """Full-day leave on scheduled workdays of a suspending status, with
    tracking during leave switched on."""
    r = Run(spark, location, DEFAULT_RUN.with_(tracking_during_leave=True))
    t = r.t
    return calendar.status_leave(t.employees, t.rosters, t.holidays, t.status_history,
                                 t.leave_records, r.p)


def daily_leave(spark: SparkSession, location: str) -> DataFrame:
    """Per employee-day leave summary."""
    return calendar.daily_leave(Run(spark, location).t.leave_records)


# ---------------------------------------------------------------------------
# Punches and shifts


def clean_punches(spark: SparkSession, location: str) -> DataFrame:
    """Punches fit for matching."""
    return Run(spark, location).clean


def debounce_punches(spark: SparkSession, location: str) -> DataFrame:
    """Clean punches without repeated swipes."""
    r = Run(spark, location)
    return r.marked.where("kept").select("employee_id", "ts", "direction")


def to_minute_axis(spark: SparkSession, location: str) -> DataFrame:
    """Each clean punch on its work date's minute axis."""
    r = Run(spark, location)
    return punches.to_minute_axis(r.clean, r.p)


def normalize_shifts(spark: SparkSession, location: str) -> DataFrame:
    """One definition per shift code and office flag."""
    return Run(spark, location).normalized


def double_shift_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Allowed shift pairs of the double-shift regime."""
    return shifts.double_shift_pairs(Run(spark, location).normalized)


def candidate_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Candidate shifts of every punched employee-day."""
    r = Run(spark, location)
    return matching.candidate_shifts(r.clean, r.normalized)


def match_candidate_punches(spark: SparkSession, location: str) -> DataFrame:
    """The in and out punches of every candidate shift."""
    return Run(spark, location).matched.select(
        "employee_id", "work_date", "shift_code", "is_office", "in_ts", "out_ts")


def proximity_score(spark: SparkSession, location: str) -> DataFrame:
    """Closeness score of each candidate's punches."""
    r = Run(spark, location)
    return scoring.proximity_score(r.matched, r.p)


def daily_shift_and_hours(spark: SparkSession, location: str) -> DataFrame:
    """Top-scoring shift and payable hours of each punched day."""
    return scoring.best_shift(Run(spark, location).scored)


def weekly_modal_shift(spark: SparkSession, location: str) -> DataFrame:
    """Most frequent rostered shift per employee and week."""
    r = Run(spark, location)
    return scoring.weekly_modal_shift(r.t.rosters, r.t.shifts)


# ---------------------------------------------------------------------------
# Known-shift attendance


def pin_known_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Days whose shift is fixed by an approved roster."""
    return Run(spark, location).pinned


def match_known_in(spark: SparkSession, location: str) -> DataFrame:
    """Arrival of each known-shift day by tiers."""
    r = Run(spark, location)
    return matching.match_known_in(r.known, r.minutes, r.p)


def first_in_last_out(spark: SparkSession, location: str) -> DataFrame:
    """Single-period attendance of known-shift days."""
    return Run(spark, location).filo


def in_middle_out(spark: SparkSession, location: str) -> DataFrame:
    """In, break and out punches of known-shift days."""
    r = Run(spark, location)
    return matching.in_middle_out(r.known, r.minutes, r.p)


def drop_short_spans(spark: SparkSession, location: str) -> DataFrame:
    """Known-shift days whose out is too close to the in."""
    r = Run(spark, location)
    known_in = matching.match_known_in(r.known, r.minutes, r.p)
    return matching.drop_short_spans(known_in, r.known, r.minutes, r.p)


def worked_minutes(spark: SparkSession, location: str) -> DataFrame:
    """Worked and standard minutes of known-shift days."""
    return Run(spark, location).worked.select("employee_id", "work_date", "worked", "std")


def publish_hours(spark: SparkSession, location: str) -> DataFrame:
    """Payable hours of unlocked known-shift days."""
    return Run(spark, location).published


def apply_grace(spark: SparkSession, location: str) -> DataFrame:
    """Arrival and departure minutes after the detector's grace."""
    r = Run(spark, location)
    return worked.apply_grace(r.filo, r.t.shifts, r.grace)


def maternity_credit(spark: SparkSession, location: str) -> DataFrame:
    """Worked minutes credited with the maternity allowance."""
    r = Run(spark, location)
    return worked.maternity_credit(r.worked, r.maternity, r.p)


def resolve_leave_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Punches and full-day leave reconciled under the default policy."""
    r = Run(spark, location)
    return worked.resolve_leave_conflicts(r.filo, r.day_types, r.t.leave_records)


def fill_exempt_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Shift times filled in for punch-exempt staff."""
    r = Run(spark, location)
    return worked.fill_exempt_attendance(r.filo, r.t.shifts, r.scope, r.day_types,
                                         r.t.leave_records)


# ---------------------------------------------------------------------------
# Calculator


def late_early_minutes(spark: SparkSession, location: str) -> DataFrame:
    """Late and early minutes of known-shift workdays."""
    return Run(spark, location).late_early


def late_early_events(spark: SparkSession, location: str) -> DataFrame:
    """Late-in and early-out ledger rows."""
    r = Run(spark, location).with_stored_filo()
    return lateness.late_early_events(r.late_detail, r.published)


def maternity_late_offset(spark: SparkSession, location: str) -> DataFrame:
    """Late and early minutes after spending the maternity allowance."""
    r = Run(spark, location)
    return lateness.maternity_late_offset(r.late_early, r.maternity, r.p)


def overtime_segments(spark: SparkSession, location: str) -> DataFrame:
    """Before, after and rest-day overtime segments."""
    return Run(spark, location).segments.drop("shift_id")


def overtime_by_band(spark: SparkSession, location: str) -> DataFrame:
    """Overtime pieces by rate band, in payable hours."""
    return Run(spark, location).pieces


def night_hours(spark: SparkSession, location: str) -> DataFrame:
    """Night-window hours of overnight shifts."""
    return Run(spark, location).nights


def night_premium(spark: SparkSession, location: str) -> DataFrame:
    """Night premium ledger rows for the listed shifts."""
    r = Run(spark, location)
    return overtime.night_premium(r.nights, r.t.shifts, r.p)


# ---------------------------------------------------------------------------
# Reports


def monthly_timesheet(spark: SparkSession, location: str) -> DataFrame:
    """Per employee and month: days, hours, late/early minutes, overtime."""
    r = Run(spark, location).with_stored_filo()
    return reports.monthly_timesheet(r.published, r.late_early, r.pieces)


def weekly_hours(spark: SparkSession, location: str) -> DataFrame:
    """Weekly payable and overtime hours against the weekly limit."""
    r = Run(spark, location).with_stored_filo()
    return reports.weekly_hours(r.published, r.pieces, r.p)


def roster_adherence(spark: SparkSession, location: str) -> DataFrame:
    """Planned workdays against punched days."""
    r = Run(spark, location)
    return reports.roster_adherence(r.t.rosters, r.clean)


def missing_punch_report(spark: SparkSession, location: str) -> DataFrame:
    """Known-shift days missing an in or an out."""
    r = Run(spark, location)
    return reports.missing_punch_report(r.filo, r.t.locks)


def late_arrival_top_k(spark: SparkSession, location: str) -> DataFrame:
    """The most-late employees of each department."""
    r = Run(spark, location)
    return reports.late_arrival_top_k(r.late_early, r.t.employees, r.p)


def device_hourly_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Punches and badges per reader per hour."""
    return reports.device_hourly_traffic(Run(spark, location).t.punches)


def approx_device_daily_badges(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct badges per reader per day."""
    return reports.approx_device_daily_badges(Run(spark, location).t.punches)


def punch_arrival_lag(spark: SparkSession, location: str) -> DataFrame:
    """Arrival lag of punches by source and day."""
    return reports.punch_arrival_lag(Run(spark, location).t.punches)


def absence_rate_by_department(spark: SparkSession, location: str) -> DataFrame:
    """Share of tracked workdays without punch or leave."""
    r = Run(spark, location)
    return reports.absence_rate_by_department(r.day_types, r.status, r.t.employees, r.clean,
                                              r.t.leave_records)


def leave_usage_by_code(spark: SparkSession, location: str) -> DataFrame:
    """Leave hours, employees and days per code and month."""
    return reports.leave_usage_by_code(Run(spark, location).t.leave_records)


def on_site_headcount(spark: SparkSession, location: str) -> DataFrame:
    """Employees present per site and 15-minute slot."""
    r = Run(spark, location)
    return reports.on_site_headcount(r.filo, r.t.employees)


# ---------------------------------------------------------------------------
# Loads and streams


def _outputs(spark: SparkSession, job: str, location: str) -> dict[str, str]:
    """Output and checkpoint folders of a job over one source location,
    under the cluster's shared folder."""
    from shiftwise.streaming.common import stream_dirs

    return stream_dirs(spark, job, location)


def ingest_punches(spark: SparkSession, location: str) -> DataFrame:
    """Validated, deduplicated punch table; bad rows go to a quarantine
    table with a reason.  A rerun replaces both."""
    from shiftwise.sources.ingest import ingest_punches as load

    t = Tables(spark, location)
    out = _outputs(spark, "ingest_punches", location)["base"]
    clean, _ = load(t.punches, t.employees, f"{out}/clean", f"{out}/quarantine")
    return clean


def stream_punch_ingest(spark: SparkSession, location: str) -> DataFrame:
    """The punch log ingested as a stream with the batch load's validation;
    restarts from its checkpoint."""
    from shiftwise.streaming.common import punch_source
    from shiftwise.streaming.ingest import stream_punch_ingest as run

    d = _outputs(spark, "stream_punch_ingest", location)
    clean, _ = run(spark, punch_source(location), Tables(spark, location).employees, d["base"],
                   d["checkpoint"])
    return clean


def stream_debounce(spark: SparkSession, location: str) -> DataFrame:
    """Bursts of repeated swipes of the live feed, one row per burst."""
    from shiftwise.streaming.common import punch_source
    from shiftwise.streaming.debounce import stream_debounce as run

    d = _outputs(spark, "stream_debounce", location)
    return run(spark, punch_source(location), d["base"], d["checkpoint"])


def stream_device_counts(spark: SparkSession, location: str) -> DataFrame:
    """Hourly punch counts per reader from the live feed, late uploads
    included up to two weeks."""
    from shiftwise.streaming.common import punch_source
    from shiftwise.streaming.device_counts import stream_device_counts as run

    d = _outputs(spark, "stream_device_counts", location)
    return run(spark, punch_source(location), d["base"], d["checkpoint"],
               late_days=DEFAULT_RUN.stream_late_days)


# ---------------------------------------------------------------------------
# Detection


def assign_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Greedy shift of every punched day, settling the best-scoring days
    first and rescoring their neighbours."""
    from shiftwise.operators import assignment

    r = Run(spark, location)
    return assignment.assign_shifts(r.minutes, r.normalized, r.p, 0, *r.context)


def detect_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Whole detector run over all days of the tables: shift, attendance period and
    worked hours of every unlocked day, merged into the stored roster and
    attendance; returns the stored attendance."""
    from shiftwise.plans import runs

    r = Run(spark, location)
    r.t.__dict__["locks"] = runs.current_locks(spark, r.t, location)
    attendance, _ = runs.detector_run(spark, r.t, runs.whole_window(spark, r.t, r.p, location), location)
    return attendance


# ---------------------------------------------------------------------------
# Whole calculator and incremental runs


def calculate_pay_facts(spark: SparkSession, location: str) -> DataFrame:
    """Whole calculator run over the stored attendance (detected first when
    none is stored): late/early, overtime and night ledgers, replaced for
    the processed days; returns the run's facts in one long table."""
    from shiftwise.plans import runs

    r = Run(spark, location)
    r.t.__dict__["locks"] = runs.current_locks(spark, r.t, location)
    p = runs.whole_window(spark, r.t, r.p, location)
    attendance = runs.latest_attendance(spark, r.t, p, location)
    return runs.calculator_run(spark, r.t, p, location, attendance)


def incremental_recompute(spark: SparkSession, location: str) -> DataFrame:
    """Recompute the queued days and the day before each, merge results and
    ledgers, and mark them as done in the queue."""
    from shiftwise.plans import runs

    r = Run(spark, location)
    r.t.__dict__["locks"] = runs.current_locks(spark, r.t, location)
    return runs.incremental_run(spark, r.t, runs.whole_window(spark, r.t, r.p, location), location)


def stream_attendance(spark: SparkSession, location: str) -> DataFrame:
    """Attendance kept current from the live punch feed: each micro-batch
    recomputes the unlocked days its punches touch and merges them."""
    from shiftwise.streaming.attendance import stream_attendance as run
    from shiftwise.streaming.common import punch_source

    d = _outputs(spark, "stream_attendance", location)
    return run(spark, punch_source(location), location, d["base"], d["checkpoint"], DEFAULT_RUN)


# ---------------------------------------------------------------------------
# Other punch modes


def pair_free_punches(spark: SparkSession, location: str) -> DataFrame:
    """Up to eight in/out periods per known-shift day for free punching."""
    from shiftwise.operators import periods

    r = Run(spark, location)
    return periods.pair_free_punches(r.known_until_next, r.minutes, r.t.leave_records, r.p)


def pair_around_break(spark: SparkSession, location: str) -> DataFrame:
    """Two periods per known-shift day, split around the break."""
    from shiftwise.operators import periods

    r = Run(spark, location)
    return periods.pair_around_break(r.known_until_next, r.minutes, r.t.leave_records, r.p)


def slot_punches(spark: SparkSession, location: str) -> DataFrame:
    """Morning, afternoon and overtime slots per known-shift day."""
    from shiftwise.operators import periods

    r = Run(spark, location)
    return periods.slot_punches(r.known_until_next, r.minutes, r.t.leave_records, r.p)


# ---------------------------------------------------------------------------
# Worked time, leave and maternity rules over detected attendance


def scale_to_paid_hours(spark: SparkSession, location: str) -> DataFrame:
    """Worked minutes of known-shift days on their shift row's pay scale,
    less leave."""
    r = Run(spark, location)
    return worked.scale_to_paid_hours(r.worked, r.t.shifts, r.t.leave_records)


def allocate_leave_to_periods(spark: SparkSession, location: str) -> DataFrame:
    """Partial leave drawn against the gaps of stored multi-period days."""
    r = Run(spark, location)
    return lateness.allocate_leave_to_periods(r.t.attendance, r.known, r.t.leave_records)


def offset_partial_leave(spark: SparkSession, location: str) -> DataFrame:
    """Late and early minutes of workdays with partial leave, after the leave."""
    r = Run(spark, location)
    return lateness.offset_partial_leave(r.filo, r.t.shifts, r.day_types, r.t.leave_records, r.grace)


# ---------------------------------------------------------------------------
# Neighbouring days and stored corrections


def neighbour_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Times between which each day's punches must lie."""
    return Run(spark, location).bounds


def match_known_out(spark: SparkSession, location: str) -> DataFrame:
    """Departure of each known-shift day by tiers, clear of its neighbours."""
    r = Run(spark, location)
    known_in = matching.match_known_in(r.known, r.minutes, r.p)
    return neighbours.match_known_out(r.known, known_in, r.bounds, r.minutes)


def resolve_lone_punch(spark: SparkSession, location: str) -> DataFrame:
    """Whether the only punch of a known-shift day was its arrival or its departure."""
    r = Run(spark, location)
    return neighbours.resolve_lone_punch(r.known, r.bounds, r.minutes, r.p)


def apply_manual_times(spark: SparkSession, location: str) -> DataFrame:
    """Known-shift attendance with the times that supervisors fixed."""
    r = Run(spark, location)
    return neighbours.apply_manual_times(r.filo, r.known, r.minutes, r.t.attendance, r.p)


def reconcile_day_edges(spark: SparkSession, location: str) -> DataFrame:
    """Known-shift attendance in which every punch belongs to one day."""
    r = Run(spark, location)
    return neighbours.reconcile_day_edges(r.known, matching.match_known_in(r.known, r.minutes, r.p), r.clean, r.p)


def queue_late_punches(spark: SparkSession, location: str) -> DataFrame:
    """Days that punches reached too late; adds them to the recompute queue."""
    from shiftwise import sinks

    from shiftwise.plans import runs

    t = Run(spark, location).t
    log = runs.queue_log(spark, t, location)
    late = sinks.write_snapshot(spark, scope.queue_late_punches(
        t.punches, t.devices, t.employees, t.attendance, t.locks, log.where("done_at is null"),
        log.where("done_at is not null")), "late_days")
    runs.enqueue(spark, t, location, late.withColumn("reason", F.lit("late punch")))
    return late


def coverage_score(spark: SparkSession, location: str) -> DataFrame:
    """How well each candidate shift is covered by its punches."""
    r = Run(spark, location)
    return scoring.coverage_score(r.matched, r.normalized, r.p)


def detection_score(spark: SparkSession, location: str) -> DataFrame:
    """Complete score of every candidate shift, with what moved it."""
    return Run(spark, location).detection


def apply_habit_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Closeness of each candidate shift measured from habitual times."""
    r = Run(spark, location)
    return scoring.apply_habit_profiles(r.matched, r.normalized, r.t.shifts, r.t.employees, r.t.habit_profiles, r.p)


def maternity_overtime(spark: SparkSession, location: str) -> DataFrame:
    """Overtime segments of days inside a maternity window."""
    r = Run(spark, location)
    periods = r.filo.join(r.eligible.where("eligible"), "employee_id", "left_semi")
    return overtime.maternity_overtime(periods, r.t.shifts, r.maternity, r.day_types,
                                       r.t.leave_records, r.p)


def build_habit_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Habitual in/out minutes per shift at company, department, section,
    employee-type and employee scope."""
    from shiftwise.operators import habits

    r = Run(spark, location)
    att = r.filo.join(r.known.select("employee_id", "work_date", "shift_code"),
                      ["employee_id", "work_date"])
    return habits.build_habit_profiles(att, r.t.employees)


def widen_to_outer_punches(spark: SparkSession, location: str) -> DataFrame:
    """Greedy assignment with each day's times moved out to its first and last punch."""
    from shiftwise import sinks
    from shiftwise.operators import assignment

    r = Run(spark, location)
    day = ["employee_id", "work_date"]
    assigned = sinks.write_snapshot(spark, assignment.assign_shifts(r.minutes, r.normalized, r.p, 0, *r.context), "assigned_days")
    by_hand = r.t.attendance.where("manual_edit = 3").select(*day).distinct().withColumn("fixed", F.lit(True))
    days = (assigned.join(F.broadcast(r.normalized.select("shift_code", "is_office", "ws", "we")), ["shift_code", "is_office"])
            .join(by_hand, day, "left").withColumn("fixed", F.coalesce("fixed", F.lit(False))))
    return neighbours.widen_to_outer_punches(days, r.minutes, r.p).select(*day, "shift_code", "is_office", "in_ts", "out_ts", "fixed")


def reassign_suspect_days(spark: SparkSession, location: str) -> DataFrame:
    """Greedy assignment followed by up to two reruns, without the current
    shift, of day ranges that leave a punch stranded between them."""
    from shiftwise.operators import assignment

    r = Run(spark, location)
    return assignment.assign_shifts(r.minutes, r.normalized, r.p,
                                    assignment.MAX_REASSIGN_PASSES, *r.context)


# ---------------------------------------------------------------------------
# Ledger rules


def quarantine_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The run's overtime pieces, with ``held`` marking pieces of ledger rows
    that repeat a piece (held back, their day left queued)."""
    from shiftwise.operators import ledgers

    return ledgers.quarantine_duplicates(Run(spark, location).pieces)


def alternate_ledger_overtime(spark: SparkSession, location: str) -> DataFrame:
    """Overtime from the audit copy of attendance (in/middle/out punches of
    every known-shift day, locked or not) into a second ledger."""
    from shiftwise.plans import calculator

    r = Run(spark, location)
    audit = (matching.in_middle_out(r.known, r.minutes, r.p)
             .join(r.known.select("employee_id", "work_date", "shift_id"),
                   ["employee_id", "work_date"]))
    return calculator.alternate_overtime(r.t, r.p, audit)


def match_guard_duty(spark: SparkSession, location: str) -> DataFrame:
    """Attendance of 24-hour guards on every scheduled day (the approved
    roster's shift, else the top-scoring one), with missing outs found near
    the shift end and days sharing punches cleared alternately."""
    r = Run(spark, location)
    guards = r.scope.where(F.col("guard_24h")).select("employee_id")
    day = ["employee_id", "work_date"]
    rank = F.struct("score", "std_min", "shift_code", "is_office")
    best = (r.scored.join(guards, "employee_id", "left_semi")
            .join(r.pinned.select(*day), day, "left_anti")
            .groupBy(*day).agg(F.max_by(F.struct("shift_code", "is_office"), rank).alias("_b"))
            .select(*day, "_b.shift_code", "_b.is_office"))
    detected = shifts.weekday_shift_ids(best, r.t.shifts).select(*day, "shift_id")
    scheduled = r.pinned.select(*day, "shift_id").unionByName(detected)
    days = matching.known_days(scheduled.join(guards, "employee_id", "left_semi"), r.t.shifts)
    periods = matching.first_in_last_out(days, r.minutes, r.p)
    return matching.match_guard_duty(days, periods, r.minutes, guards)


def match_double_shifts(spark: SparkSession, location: str) -> DataFrame:
    """Two shifts in one day for staff on the double-shift regime."""
    r = Run(spark, location)
    staff = r.scope.where(F.col("double_shift")).select("employee_id")
    return matching.match_double_shifts(r.minutes, shifts.double_shift_pairs(r.normalized),
                                        r.normalized, staff)


def maternity_shift_times(spark: SparkSession, location: str) -> DataFrame:
    """Known-shift days in a maternity window with the worse side of the day
    moved by the allowance (option 3)."""
    r = Run(spark, location)
    return worked.maternity_shift_times(r.filo, r.t.shifts, r.maternity, 3, r.p)


def fill_excused_punches(spark: SparkSession, location: str) -> DataFrame:
    """Known-shift attendance with missing punches filled on work-away leave."""
    r = Run(spark, location)
    return worked.fill_excused_punches(r.filo, r.t.shifts, r.t.leave_records)


def cap_by_leave(spark: SparkSession, location: str) -> DataFrame:
    """Worked minutes of known-shift days capped by hand-entered absence leave."""
    r = Run(spark, location)
    return worked.cap_by_leave(r.worked.select("employee_id", "work_date", "shift_id", "worked",
                                               "std"), r.t.leave_records)


def free_periods(spark: SparkSession, location: str) -> DataFrame:
    """Free-punching periods with any period overlapping the one before it removed."""
    from shiftwise.operators import periods

    r = Run(spark, location)
    return worked.remove_overlaps(periods.pair_free_punches(r.known_until_next, r.minutes, r.t.leave_records, r.p))


# ---------------------------------------------------------------------------
# Stored attendance: pay facts and closing


def attendance_facts(spark: SparkSession, location: str) -> DataFrame:
    """Base table of the pay calculation, one row per stored attendance period."""
    return Run(spark, location).facts


def clamp_to_overtime_windows(spark: SparkSession, location: str) -> DataFrame:
    """Stored periods cut to the hours in which overtime is allowed."""
    return Run(spark, location).clamped.drop("shift_id")


def close_pay_period(spark: SparkSession, location: str) -> DataFrame:
    """Days that stay open at the end of the period, with the reasons; writes the
    locks with the settled days added."""
    from shiftwise import sinks
    from shiftwise.plans import runs

    r = Run(spark, location)
    t, locks = r.t, runs.current_locks(spark, r.t, location)
    days = sinks.write_snapshot(spark, closing.period_days(
        r.day_types, r.status, t.employees, r.scope.where("punch_exempt"), t.leave_records, t.attendance,
        scope.expand_pending_days(t.pending, t.employees), locks), "period_days")
    runs.save(spark, location, "locks", closing.with_settled_days(locks, days, r.p.as_of, "pay period"))
    return days.where(closing.is_open())


def changes_after_lock(spark: SparkSession, location: str) -> DataFrame:
    """Locked days that changed after their lock, for payroll to correct later."""
    t = Run(spark, location).t
    return closing.changes_after_lock(t.locks, t.punches, t.devices, t.employees, t.leave_records, t.rosters, t.attendance)


def audit_stored_attendance(spark: SparkSession, location: str) -> DataFrame:
    """How far every stored arrival and departure is from the nearest punch."""
    r = Run(spark, location)
    return closing.audit_stored_attendance(r.t.attendance, r.clean)
