"""Ledger rules and organisation history on small hand-built rows."""

from datetime import date

from shiftwise.operators import ledgers, scope

D1, D2, D3 = date(2025, 3, 3), date(2025, 3, 4), date(2025, 3, 5)
PIECES = ("employee_id string, work_date date, category int, kind int, range_no int, "
          "from_min int, to_min int, hours double, approved boolean, status int")


def _rows(df, cols=None):
    return sorted((tuple(r) for r in df.select(*(cols or df.columns)).collect()),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def test_quarantine_holds_whole_rows_with_a_repeat(spark):
    p = spark.createDataFrame([
        ("A", D1, 2, 11, 1, 1020, 1080, 1.0, True, 1),
        ("A", D1, 2, 11, 1, 1020, 1080, 1.0, True, 1),   # repeat
        ("A", D1, 2, 11, 2, 1080, 1320, 4.0, True, 1),   # other range of the same row
        ("A", D1, 1, 11, 1, 400, 480, 1.0, True, 1),     # other category: kept
        ("B", D1, 2, 11, 1, 1020, 1080, 1.0, True, 1)], PIECES)
    m = ledgers.quarantine_duplicates(p)
    held = _rows(m.where("held"), ["employee_id", "category", "range_no"])
    assert held == [("A", 2, 1), ("A", 2, 1), ("A", 2, 2)]
    assert _rows(ledgers.held_days(m)) == [("A", D1)]


def test_reconcile_confirmed(spark):
    stored = spark.createDataFrame([
        ("A", D1, 2, 11, 1, 1020, 1260, 4.0, False, 3),  # confirmed, unapproved, above excess: removed
        ("A", D2, 2, 11, 1, 1020, 1260, 4.0, False, 3),  # same on a locked day: kept
        ("A", D3, 2, 11, 1, 1020, 1260, 4.0, False, 3),  # a new total within 2 h: kept
        ("B", D1, 2, 11, 1, 1020, 1080, 1.0, True, 3),   # approved: kept
        ("B", D2, 1, 11, 1, 420, 480, 1.0, False, 1)], PIECES)
    new = spark.createDataFrame([
        ("A", D3, 2, 11, 1, 1020, 1200, 3.0, True, 1),   # starts with a confirmed row: suppressed
        ("B", D1, 2, 11, 1, 1020, 1100, 1.0, True, 1),   # likewise
        ("B", D2, 1, 11, 1, 420, 480, 1.0, True, 1)], PIECES)
    locks = spark.createDataFrame([("A", D2), ("A", D2)], "employee_id string, work_date date")
    excess = spark.createDataFrame([("A", D1, 2, 1.0), ("A", D3, 2, 3.0)],
                                   "employee_id string, work_date date, category int, excess_h double")
    kept_stored, kept_new = ledgers.reconcile_confirmed(new, stored, locks, excess)
    assert _rows(kept_stored, ["employee_id", "work_date"]) == [
        ("A", D2), ("A", D3), ("B", D1), ("B", D2)]
    assert _rows(kept_new, ["employee_id", "work_date"]) == [("B", D2)]


def test_rounding_bonus_and_trip_nights(spark):
    p = spark.createDataFrame([
        ("A", D1, 3, 23, 1, 480, 960, 7.25, True, 1), ("A", D2, 2, 11, 1, 1020, 1770, 1.75, True, 1),
        ("A", D3, 2, 11, 1, 1020, 1200, 2.25, True, 3), ("B", D1, 2, 11, 1, 1020, 1800, 3.0, False, 1)],
        PIECES)
    r = ledgers.round_approved_hours(p)
    assert _rows(r, ["work_date", "approved_hours"])[:3] == [(D1, 7.5), (D1, None), (D2, 2.0)]
    windows = spark.createDataFrame([("A", D1, D3)], "employee_id string, window_start date, "
                                                     "window_end date")
    types = spark.createDataFrame([("A", D1, 1), ("A", D2, 0)], "employee_id string, work_date date, "
                                                                "day_type int")
    b = ledgers.maternity_rest_day_bonus(r, windows, types)
    assert _rows(b.where("employee_id = 'A' and work_date = date'2025-03-03'"),
                 ["hours", "approved_hours"]) == [(8.25, 8.5)]
    trips = spark.createDataFrame([("A", D2, 2.0, True), ("B", D1, 3.0, True), ("C", D1, 1.0, None)],
                                  "employee_id string, work_date date, night_count double, "
                                  "until_6am boolean")
    v = ledgers.verify_trip_nights(trips, p)
    assert _rows(v) == [("A", D2, 2.0, True, True), ("B", D1, 0.0, False, False),
                        ("C", D1, 0.0, False, False)]


def test_site_rules_in_order(spark):
    p = spark.createDataFrame([
        ("A", D1, 2, 11, 1, 1020, 1250, 3.8, True, 1, 0, "DAY", 1),
        ("A", D2, 3, 23, 2, 480, 900, 6.0, True, 1, 1, "DAY", 1),
        ("B", D1, 1, 11, 1, 400, 480, 1.5, True, 1, 0, "DAY", 2)],
        PIECES + ", day_type int, shift_code string, employee_type_id int")
    rules = spark.createDataFrame([
        (1, "snap", None, None, None, None, 11, None, 3.6, 3.9, 3.75),
        (2, "reclassify", None, None, 1, None, 23, None, 5.5, None, 61.0),
        (3, "scale", 2, "DAY", None, 1, None, None, None, 2.0, 0.8),
        (4, "withhold", 1, None, 0, None, None, None, None, None, None)], ledgers.SITE_RULE_SCHEMA)
    out = ledgers.apply_site_rules(p, rules)
    assert _rows(out, ["employee_id", "work_date", "kind", "hours", "approved"]) == [
        ("A", D1, 11, 3.75, False), ("A", D2, 61, 6.0, True), ("B", D1, 11, 1.2000000000000002, True)]


def test_org_intervals_and_groups(spark):
    cols = "employee_id string, changed_on date, division_id int, department_id int, " \
           "section_id int, group_id int, position_id int"
    hist = spark.createDataFrame([
        ("A", date(2024, 1, 1), 1, 10, 100, 1000, 5), ("A", date(2025, 3, 10), 1, 11, 110, 1100, 5),
        ("A", date(2025, 5, 1), 2, 20, 200, 2000, 5),   # after the window: ignored
        ("B", date(2025, 3, 20), 1, 10, 100, 1000, 5),  # lone row: whole window
        ("C", date(2025, 3, 5), 1, 10, 100, 1000, 5), ("C", date(2025, 3, 15), 1, 10, 101, 1000, 5)],
        cols)
    start, end = date(2025, 3, 1), date(2025, 3, 31)
    iv = scope.org_intervals(hist, start, end)
    assert _rows(iv, ["employee_id", "valid_from", "valid_to", "department_id"]) == [
        ("A", start, date(2025, 3, 9), 10), ("A", date(2025, 3, 10), end, 11),
        ("B", start, end, 10),
        ("C", date(2025, 3, 5), date(2025, 3, 14), 10), ("C", date(2025, 3, 15), end, 10)]
    assignments = spark.createDataFrame([
        ("employee", "A", "G1"), ("section", "100", "G2"), ("department", "10", "G3"),
        ("Department ", "10", "G4"), ("division", "1", "G5")],
        "level string, unit_id string, shift_group string")
    groups = spark.createDataFrame([("G1", "X"), ("G2", "X"), ("G3", "X"), ("G4", "X"), ("G5", "X"),
                                    ("G6", "Y")], "shift_group string, shift_code string")
    g = scope.resolve_shift_groups(iv.where("employee_id != 'A'"), assignments, groups)
    assert _rows(g, ["employee_id", "valid_from", "shift_group"]) == [
        ("B", start, "G2"), ("C", date(2025, 3, 5), "G2"), ("C", date(2025, 3, 15), "G3"),
        ("C", date(2025, 3, 15), "G4")]
    a = scope.resolve_shift_groups(iv.where("employee_id = 'A'"), assignments, groups)
    assert set(r.shift_group for r in a.collect()) == {"G1"}
    nobody = spark.createDataFrame([], "level string, unit_id string, shift_group string")
    every = scope.resolve_shift_groups(iv.where("employee_id = 'B'"), nobody, groups)
    assert sorted(r.shift_group for r in every.collect()) == ["G1", "G2", "G3", "G4", "G5", "G6"]


def test_latest_trips_keeps_latest_booking_with_ties(spark):
    trips = spark.createDataFrame([
        ("A", date(2025, 3, 2), date(2025, 3, 4), 1, False, 2025, 3),
        ("A", date(2025, 3, 2), date(2025, 3, 4), 1, False, 2025, 4),
        ("A", date(2025, 3, 2), date(2025, 3, 5), 2, False, 2025, 4),   # tie: kept
        ("B", date(2025, 3, 9), date(2025, 3, 9), 3, False, 2025, 3),   # other type: out
        ("C", date(2025, 3, 9), date(2025, 3, 12), 3, True, 2025, 3),   # site stay: in
        ("D", date(2025, 4, 9), date(2025, 4, 9), 1, False, 2025, 4)],  # other month: out
        "employee_id string, start_date date, end_date date, trip_type int, site_stay boolean, "
        "pay_year int, pay_month int")
    out = scope.latest_trips(trips, date(2025, 3, 1), date(2025, 3, 31))
    assert _rows(out, ["employee_id", "end_date", "pay_month"]) == [
        ("A", date(2025, 3, 4), 4), ("A", date(2025, 3, 5), 4), ("C", date(2025, 3, 12), 3)]
