"""Scope of a run: window, roster, queue, locks, status and org policy.

Organisation policy (grace minutes, punch exemption, 24-hour guards, double
shifts, overtime switches) lives on ``org_units`` rows and is inherited by
employees through their unit ids, the most specific level first.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.config import Params


def _d(x: date) -> Column:
    return F.lit(x).cast("date")


def _units(org_units: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    """org_units keyed by unit_id under prefixed column names (broadcast:
    the unit table is a fixed rule table)."""
    return F.broadcast(org_units.select(
        F.col("unit_id").alias(f"{prefix}_unit"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in cols]))


def with_units(employees: DataFrame, org_units: DataFrame, levels: dict[str, str],
               cols: list[str]) -> DataFrame:
    """Left-joins the unit row of each level (prefix -> employee column)."""
    out = employees
    for prefix, key in levels.items():
        u = _units(org_units, prefix, cols)
        out = out.join(u, out[key] == u[f"{prefix}_unit"], "left").drop(f"{prefix}_unit")
    return out


def org_flags(employees: DataFrame, org_units: DataFrame) -> DataFrame:
    """Inherited punch-exempt, 24-hour guard and double-shift flags, default
    false.  Punch-exempt: the employee's own value, else the division's.
    Guard: section, else department.  Double shift: section, department,
    division."""
    e = with_units(employees, org_units,
                   {"div": "division_id", "dep": "department_id", "sec": "section_id"},
                   ["punch_exempt", "guard_24h", "double_shift"])
    false = F.lit(False)
    return e.select(
        "*",
        F.coalesce(F.col("punch_exempt"), F.col("div_punch_exempt"), false).alias("exempt"),
        F.coalesce(F.col("sec_guard_24h"), F.col("dep_guard_24h"), false).alias("guard_24h"),
        F.coalesce(F.col("sec_double_shift"), F.col("dep_double_shift"),
                   F.col("div_double_shift"), false).alias("double_shift"),
    ).drop(*[c for c in e.columns if c[:4] in ("div_", "dep_", "sec_")])


def employee_scope(employees: DataFrame, org_units: DataFrame, params: Params) -> DataFrame:
    """Employees hired by the window's end and not terminated by its start,
    with their inherited flags."""
    e = employees.where(
        (F.col("hire_date") <= _d(params.window_end))
        & (F.col("terminate_date").isNull() | (F.col("terminate_date") > _d(params.window_start))))
    return (org_flags(e, org_units)
            .select("employee_id", F.col("exempt").alias("punch_exempt"), "guard_24h",
                    "double_shift"))


def resolve_grace(employees: DataFrame, org_units: DataFrame) -> DataFrame:
    """Grace minutes by the first level that sets them.

    Detector: position, section, department, division, separately for late
    and early.  Calculator: one value from late grace of position, group,
    section, department, division, employee type.
    """
    levels = {"pos": "position_id", "grp": "group_id", "sec": "section_id",
              "dep": "department_id", "div": "division_id", "typ": "employee_type_id"}
    e = with_units(employees.select("employee_id", *levels.values()), org_units, levels,
                   ["late_grace_min", "early_grace_min"])

    def first(order, col):
        return F.coalesce(*[F.col(f"{p}_{col}") for p in order]).cast("int")

    return e.select(
        "employee_id",
        first(["pos", "sec", "dep", "div"], "late_grace_min").alias("detector_late_grace"),
        first(["pos", "sec", "dep", "div"], "early_grace_min").alias("detector_early_grace"),
        first(["pos", "grp", "sec", "dep", "div", "typ"], "late_grace_min").alias("calculator_grace"))


def overtime_eligible(employees: DataFrame, org_units: DataFrame) -> DataFrame:
    """False where the position's or department's unit switches overtime
    off; a null switch or a missing unit leaves it on."""
    e = with_units(employees.select("employee_id", "position_id", "department_id"), org_units,
                   {"pos": "position_id", "dep": "department_id"}, ["overtime_enabled"])
    off = ((F.coalesce(F.col("pos_overtime_enabled"), F.lit(True)) == F.lit(False))
           | (F.coalesce(F.col("dep_overtime_enabled"), F.lit(True)) == F.lit(False)))
    return e.select("employee_id", (~off).alias("eligible"))


def processing_window(pending: DataFrame, params: Params) -> DataFrame:
    """The run's [window_start, window_end].

    Missing bounds come from the queue's least and greatest dates; a span
    over ``max_window_days`` loses its end; what is still missing comes from
    the calendar month containing ``as_of``.
    """
    lo, hi = params.window_start, params.window_end
    agg = pending.agg(F.min("work_date").alias("qmin"), F.max("work_date").alias("qmax"))
    if lo is None or hi is None:
        start, end = F.col("qmin"), F.col("qmax")
    else:
        start, end = _d(lo), _d(hi)
    end = F.when(F.datediff(end, start) > params.max_window_days, F.lit(None).cast("date")) \
        .otherwise(end)
    month_start = F.trunc(F.lit(params.as_of).cast("date"), "month")
    return agg.select(F.coalesce(start, month_start).alias("window_start"),
                      F.coalesce(end, F.last_day(month_start)).alias("window_end"))


def expand_pending_days(pending: DataFrame, employees: DataFrame) -> DataFrame:
    """Queued days plus the day before each, for listed employees, none
    before hire, one row per employee-day."""
    staff = employees.select("employee_id", "hire_date")
    days = (pending.select("employee_id", F.explode(
        F.array(F.col("work_date"), F.date_sub("work_date", 1))).alias("work_date"))
            .distinct())
    return (days.join(staff, "employee_id")
            .where(F.col("work_date") >= F.col("hire_date"))
            .select("employee_id", "work_date"))


def queue_late_punches(punches: DataFrame, devices: DataFrame, employees: DataFrame, attendance: DataFrame,
                       locks: DataFrame, pending: DataFrame, recomputed: DataFrame | None = None) -> DataFrame:
    """Days to recompute because punches arrived after their attendance was
    written, or because they have none.

    Locked days, days before hire and days already queued are left out, so
    nothing comes back once its rows are in the queue.  ``recomputed`` days
    (employee_id, work_date, done_at) count as written again at that time.
    """
    from shiftwise.operators.punches import known_punches

    day = ["employee_id", "work_date"]
    meal = F.broadcast(devices.where("is_meal").select("device_id"))
    arrived = (known_punches(punches, employees).where(F.col("ts").isNotNull()).join(meal, "device_id", "left_anti")
               .groupBy("punch_id").agg(F.min_by(F.struct("employee_id", F.to_date("ts").alias("work_date")),
                                                 "received_at").alias("p"), F.min("received_at").alias("received_at"))
               .select("p.*", "received_at"))
    written = attendance.groupBy(*day).agg(F.max("updated_at").alias("written"))
    late = arrived.join(written, day, "left")
    last = F.col("written")
    if recomputed is not None:
        late = late.join(recomputed.groupBy(*day).agg(F.max("done_at").alias("_done")), day, "left")
        last = F.greatest("written", "_done")
    late = late.where(last.isNull() | (F.col("received_at") > last))
    return (late.groupBy(*day).agg(F.count("*").alias("late_punches"), F.max("received_at").alias("queued_at"),
                                   F.max(F.col("written").isNotNull()).alias("stored"))
            .join(employees.select("employee_id", "hire_date"), "employee_id")
            .where(F.col("hire_date").isNull() | (F.col("work_date") >= F.col("hire_date"))).drop("hire_date")
            .join(locks.select(*day), day, "left_anti").join(pending.select(*day), day, "left_anti"))


def exclude_locked_days(days: DataFrame, locks: DataFrame) -> DataFrame:
    """Days that are not closed by a lock."""
    return days.join(locks.select("employee_id", "work_date"), ["employee_id", "work_date"],
                     "left_anti")


def lock_report(locks: DataFrame, employees: DataFrame, params: Params) -> DataFrame:
    """One message per employee with locks in the window: first and last
    locked date as dd/MM/yyyy."""
    lk = (locks.where(F.col("work_date").between(_d(params.window_start), _d(params.window_end)))
          .groupBy("employee_id")
          .agg(F.min("work_date").alias("first_date"), F.max("work_date").alias("last_date")))
    msg = F.concat(F.lit("Từ :"), F.date_format("first_date", "dd/MM/yyyy"), F.lit(" đến "),
                   F.date_format("last_date", "dd/MM/yyyy"))
    return (lk.join(employees.select("employee_id", "full_name"), "employee_id")
            .select("employee_id", "full_name", "first_date", "last_date", msg.alias("message")))


def employee_days(employees: DataFrame, params: Params, cols=()) -> DataFrame:
    """Every date of the window for every employee, from hire date on."""
    start = F.greatest(_d(params.window_start), F.col("hire_date"))
    end = _d(params.window_end)
    seq = F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))
    return employees.select("employee_id", *cols, F.explode(seq).alias("work_date"))


def by_day(rows: DataFrame) -> DataFrame:
    """Rows kept per employee-day, to be joined by sorting.

    Spark judges their size by the files read, which says little of days
    expanded from intervals, and would send them whole through the driver.
    """
    return rows.hint("merge")


def status_in_force(status_history: DataFrame, start: date, end: date) -> DataFrame:
    """Status in force per employee-day between start and end.

    Intervals are inclusive at both ends, open when ``valid_to`` is null.
    Overlaps resolve to the latest ``valid_from``, then the greatest status.
    Each interval is expanded only over the requested dates, and the winner
    is a map-side-combined ``max_by``, so a long history of one employee
    does not pile into one task.
    """
    lo = F.greatest(F.col("valid_from"), _d(start))
    hi = F.least(F.coalesce(F.col("valid_to"), _d(end)), _d(end))
    seq = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    x = status_history.select(
        "employee_id", F.explode(seq).alias("work_date"),
        F.struct("valid_from", "status_id").alias("_rank"),
        F.struct("status_id", "suspends_tracking").alias("_val"))
    return (x.groupBy("employee_id", "work_date")
            .agg(F.max_by("_val", "_rank").alias("_w"))
            .select("employee_id", "work_date", F.col("_w.status_id").alias("status_id"),
                    F.col("_w.suspends_tracking").alias("suspends_tracking")))


def status_on_day(employees: DataFrame, status_history: DataFrame, params: Params) -> DataFrame:
    """Status and tracking of every employee-day of the window."""
    days = employee_days(employees, params)
    st = status_in_force(status_history, params.window_start, params.window_end)
    return (days.join(by_day(st), ["employee_id", "work_date"], "left")
            .select("employee_id", "work_date", "status_id",
                    (~F.coalesce(F.col("suspends_tracking"), F.lit(False))).alias("tracked")))


def purge_out_of_service(leave: DataFrame, employees: DataFrame,
                         status_history: DataFrame) -> DataFrame:
    """Leave rows inside employment and on tracked days, copies kept.

    The status lookup spans the leave's own dates: one aggregate row fixes
    the range before the intervals are expanded.
    """
    r = leave.agg(F.min("work_date").alias("lo"), F.max("work_date").alias("hi")).first()
    staff = employees.select("employee_id", "hire_date", "terminate_date")
    kept = (leave.join(staff, "employee_id")
            .where((F.col("work_date") >= F.col("hire_date"))
                   & (F.col("terminate_date").isNull()
                      | (F.col("work_date") < F.col("terminate_date")))))
    if r["lo"] is not None:
        st = (status_in_force(status_history, r["lo"], r["hi"])
              .where(F.col("suspends_tracking")).select("employee_id", "work_date"))
        kept = kept.join(by_day(st), ["employee_id", "work_date"], "left_anti")
    return kept.select(*leave.columns)


def maternity_windows(status_history: DataFrame, params: Params) -> DataFrame:
    """Maternity regime window per employee.

    From the latest status 10 or 11 row (ties: greatest status): its
    ``valid_from`` to its ``valid_to``, or 12 months on when open; a later
    row of another status ends it the day before, when that is earlier.
    Windows ending before the run's start are dropped.
    """
    mat = (status_history.where(F.col("status_id").isin(10, 11))
           .groupBy("employee_id")
           .agg(F.max_by(F.struct("valid_from", "valid_to", "status_id"),
                         F.struct("valid_from", "status_id")).alias("_m"))
           .select("employee_id", F.col("_m.status_id").alias("status_id"),
                   F.col("_m.valid_from").alias("window_start"),
                   F.col("_m.valid_to").alias("_to")))
    later = (status_history.select("employee_id", F.col("valid_from").alias("_vf"))
             .join(mat.select("employee_id", "window_start"), "employee_id")
             .where(F.col("_vf") > F.col("window_start"))
             .groupBy("employee_id").agg(F.min("_vf").alias("_next")))
    end = F.coalesce(F.col("_to"), F.add_months("window_start", params.maternity_window_months))
    end = F.when(F.col("_next").isNotNull() & (F.date_sub("_next", 1) < end),
                 F.date_sub("_next", 1)).otherwise(end)
    return (mat.join(later, "employee_id", "left")
            .select("employee_id", "status_id", "window_start", end.alias("window_end"))
            .where(F.col("window_end") >= _d(params.window_start)))


def remaining_pending(pending: DataFrame, employees: DataFrame, params: Params) -> DataFrame:
    """Queue rows left after a run over the window: rows of processed
    employees (listed, with a queued day inside the window) dated inside
    the window are removed; everything else stays, repeats included."""
    inside = F.col("work_date").between(_d(params.window_start), _d(params.window_end))
    processed = (pending.where(inside).select("employee_id").distinct()
                 .join(employees.select("employee_id"), "employee_id", "left_semi")
                 .withColumn("_processed", F.lit(True)))
    return (pending.join(processed, "employee_id", "left")
            .where(~(F.coalesce(F.col("_processed"), F.lit(False)) & inside))
            .select("employee_id", "work_date", "queued_at", "reason"))


def window_dates(params: Params) -> list[date]:
    n = (params.window_end - params.window_start).days
    return [params.window_start + timedelta(days=i) for i in range(n + 1)]


# ---------------------------------------------------------------------------
# Organisation history, shift groups and trips

ORG_LEVELS = ("employee", "group", "section", "department", "division")


def org_intervals(org_history: DataFrame, start: date, end: date) -> DataFrame:
    """Validity intervals of each employee's organisation over [start, end].

    ``org_history`` rows are changes (employee_id, changed_on, division_id,
    department_id, section_id, group_id, position_id).  The state in force
    at the start (the latest change on or before it) opens at the start;
    each change inside the window opens an interval; an interval ends the
    day before the next one opens, the last at the window's end.  An
    employee with a single change row is covered for the whole window.
    """
    cols = ["division_id", "department_id", "section_id", "group_id", "position_id"]
    h = org_history.where(F.col("changed_on") <= _d(end))
    state = F.struct("changed_on", *cols)
    at_start = (h.where(F.col("changed_on") <= _d(start)).groupBy("employee_id")
                .agg(F.max(state).alias("_s"))
                .select("employee_id", _d(start).alias("valid_from"), *[F.col(f"_s.{c}") for c in cols]))
    inside = h.where(F.col("changed_on") > _d(start)).select(
        "employee_id", F.col("changed_on").alias("valid_from"), *cols)
    lone = (org_history.groupBy("employee_id").agg(F.count("*").alias("_n"))
            .where("_n = 1").select("employee_id"))
    rows = at_start.unionByName(inside).dropDuplicates(["employee_id", "valid_from"])
    rows = rows.join(lone.withColumn("_lone", F.lit(True)), "employee_id", "left").withColumn(
        "valid_from", F.when(F.col("_lone"), _d(start)).otherwise(F.col("valid_from"))).drop("_lone")
    w = Window.partitionBy("employee_id").orderBy("valid_from")
    return rows.select("employee_id", "valid_from",
                       F.coalesce(F.date_sub(F.lead("valid_from").over(w), 1), _d(end)).alias("valid_to"),
                       *cols)


def resolve_shift_groups(intervals: DataFrame, assignments: DataFrame,
                         group_shifts: DataFrame) -> DataFrame:
    """Allowed shift groups of every organisation interval.

    ``assignments`` map (level, unit_id) to a shift group, level being one of
    ``ORG_LEVELS`` (unit_id is the employee id at employee level).  An
    interval takes every group assigned at the most specific level that has
    any; one with none takes every group of ``group_shifts``.
    """
    units = F.array(
        F.struct(F.lit(0).alias("rank"), F.lit("employee").alias("level"),
                 F.col("employee_id").cast("string").alias("unit_id")),
        *[F.struct(F.lit(k).alias("rank"), F.lit(lvl).alias("level"),
                   F.col(f"{lvl}_id").cast("string").alias("unit_id"))
          for k, lvl in enumerate(ORG_LEVELS[1:], start=1)])
    keys = ["employee_id", "valid_from", "valid_to"]
    x = intervals.select(*keys, F.inline(units))
    a = assignments.select(F.lower(F.trim("level")).alias("level"),
                           F.col("unit_id").cast("string").alias("unit_id"), "shift_group").distinct()
    hits = x.join(a, ["level", "unit_id"])
    best = hits.groupBy(*keys).agg(F.min("rank").alias("rank"))
    chosen = hits.join(best, [*keys, "rank"]).select(*keys, "shift_group", "level")
    groups = group_shifts.agg(F.collect_set("shift_group").alias("_all"))  # one row
    everything = (intervals.select(*keys).join(best.select(*keys), keys, "left_anti")
                  .crossJoin(F.broadcast(groups))
                  .select(*keys, F.explode_outer("_all").alias("shift_group"), F.lit("default").alias("level")))
    return chosen.unionByName(everything)


def latest_trips(trips: DataFrame, month_start: date, month_end: date) -> DataFrame:
    """Business trips of one pay month: type 1 or 2 or with a site stay,
    starting in the month; per employee and start date only the bookings
    of the latest pay month (year * 12 + month), ties kept."""
    t = trips.where((F.col("trip_type").isin(1, 2) | F.coalesce(F.col("site_stay"), F.lit(False)))
                    & F.col("start_date").between(_d(month_start), _d(month_end)))
    t = t.withColumn("_ym", F.col("pay_year") * 12 + F.col("pay_month"))
    latest = t.groupBy("employee_id", "start_date").agg(F.max("_ym").alias("_ym"))
    return t.join(latest, ["employee_id", "start_date", "_ym"]).drop("_ym")
