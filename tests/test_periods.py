"""The punch-mode folds against plain-Python models of the same rules, on
small random days that include odd cases: punches in the break, several in
one minute, none in the window, lone punches."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.operators import periods, punches

P = Params()
DAY0 = date(2025, 3, 3)


def _model_pairs(ps, ws, bs, be, max_p, free):
    out, cur, last_out, done = [], None, None, False
    for m, first, last in ps:
        if done:
            continue
        if cur is None:
            if (last_out is None or first > last_out) and (not free or m < ws + 1320):
                cur = (m, first)
        elif m >= cur[0] + P.min_span_min and (not free or m > ws):
            out.append((cur[1], last))
            last_out, cur = last, None
            done = len(out) >= max_p
        elif bs is not None and bs <= cur[0] <= be and m < be + 15:
            cur = (m, first)
    if cur is not None and not done:
        out.append((cur[1], None))
    return out


def _random_days(n, seed):
    rnd = random.Random(seed)
    rows, days = [], []
    for i in range(n):
        emp = f"E{i % 7}"
        d = DAY0 + timedelta(days=i // 7)
        ws = rnd.choice([360, 480, 1320])
        we = ws + rnd.choice([480, 540, 720])
        bs, be = (ws + 240, ws + 300) if rnd.random() < 0.7 else (None, None)
        days.append((emp, d, 1, ws, we, bs, be, we + 30 if rnd.random() < 0.5 else None,
                     we + 210 if rnd.random() < 0.5 else None))
        mid = datetime(d.year, d.month, d.day)
        for _ in range(rnd.choice([0, 1, 2, 3, 4, 6, 9])):
            m = ws + rnd.randint(-320, we - ws + 400)
            rows.append((emp, mid + timedelta(minutes=m, seconds=rnd.randint(0, 59))))
        if bs is not None and rnd.random() < 0.5:
            rows.append((emp, mid + timedelta(minutes=bs + rnd.randint(0, 60), seconds=5)))
    return days, rows


def _inputs(spark, seed, n=140):
    days, rows = _random_days(n, seed)
    dschema = ("employee_id string, work_date date, shift_id int, ws int, we int, bs int, be int, "
               "ot_after_start_min int, ot_after_end_min int")
    ddf = spark.createDataFrame(days, dschema).dropDuplicates(["employee_id", "work_date"])
    pdf = spark.createDataFrame(rows, "employee_id string, ts timestamp_ntz")
    minutes = punches.punch_minutes(pdf)
    leave = spark.createDataFrame([], "employee_id string, work_date date, leave_code string, "
                                      "leave_part int, hours double")
    return ddf, minutes, leave


def _day_lists(spark, ddf, minutes):
    d = periods.day_punches(ddf, minutes, P).collect()
    return {(r.employee_id, r.work_date): r for r in d}


def _spark_periods(df):
    got = {}
    for r in df.orderBy("period").collect():
        got.setdefault((r.employee_id, r.work_date), []).append((r.in_ts, r.out_ts))
    return got


def test_free_pairing_matches_model(spark):
    ddf, minutes, leave = _inputs(spark, 7)
    got = _spark_periods(periods.pair_free_punches(ddf, minutes, leave, P))
    for key, r in _day_lists(spark, ddf, minutes).items():
        ps = [(x.m, x.f, x.l) for x in r.ps]
        exp = [p for p in _model_pairs(ps, r.ws, r.bs, r.be, 8, True) if p != (None, None)]
        assert got.get(key, []) == exp, (key, ps)


def test_break_pairing_before_repairs_matches_model(spark):
    ddf, minutes, _ = _inputs(spark, 11)
    d = periods.day_punches(ddf, minutes, P)
    d = d.withColumn("pp", periods.pair_fold(F.col("ps"), F.col("ws"), F.col("bs"), F.col("be"),
                                             P, 2, free_mode=False)).collect()
    for r in d:
        ps = [(x.m, x.f, x.l) for x in r.ps]
        exp = _model_pairs(ps, r.ws, r.bs, r.be, 2, False)
        assert [(x.in_ts, x.out_ts) for x in r.pp] == exp, ps


def test_break_repairs(spark):
    # Shift 08:00-17:00 with a 12:00-13:00 break; punches are made up for the test.
    d = DAY0
    ddf = spark.createDataFrame(
        [("A", d, 1, 480, 1020, 720, 780, None, None), ("B", d, 1, 480, 1020, 720, 780, None, None)],
        "employee_id string, work_date date, shift_id int, ws int, we int, bs int, be int, "
        "ot_after_start_min int, ot_after_end_min int")
    t = datetime(2025, 3, 3)
    rows = [("A", t + timedelta(minutes=475)), ("A", t + timedelta(minutes=775)),
            ("A", t + timedelta(minutes=900)),
            ("B", t + timedelta(minutes=478)), ("B", t + timedelta(minutes=719)),
            ("B", t + timedelta(minutes=1010))]
    minutes = punches.punch_minutes(spark.createDataFrame(rows, "employee_id string, ts timestamp_ntz"))
    leave = spark.createDataFrame([], "employee_id string, work_date date, leave_code string, "
                                      "leave_part int, hours double")
    got = _spark_periods(periods.pair_around_break(ddf, minutes, leave, P))
    # A: 07:55-12:55 pairs; 15:00, a lone second in 120 before the end, becomes the
    # second out; then the first out at 12:55, 5 from the break's end, becomes the
    # missing second in.
    assert got[("A", d)] == [(t + timedelta(minutes=475), None),
                             (t + timedelta(minutes=775), t + timedelta(minutes=900))]
    # B: 07:58-11:59 pairs, 16:50 is a lone second in near the end: it becomes the out.
    assert got[("B", d)] == [(t + timedelta(minutes=478), t + timedelta(minutes=719)),
                             (None, t + timedelta(minutes=1010))]


def _model_slots(ps, ws, we, bs, be, ot_s, ot_e):
    has_break = bs is not None and be is not None and bs < be
    b_s, b_e = (bs, be) if has_break else (we, we)
    if ot_s is not None and ot_s < ws:
        ot_s += 1440
    if ot_e is not None and ot_s is not None and ot_e <= ot_s:
        ot_e += 1440
    win_end = ws + P.search_after_min
    half_ot = (we + ot_s) // 2 if ot_s is not None else None
    stop1 = b_e + (b_e - b_s) // 2 if has_break else (half_ot if half_ot is not None else win_end)
    stop2 = min(half_ot if half_ot is not None else win_end, win_end)
    slots = [(ws, b_s, 300, stop1, True), (b_e, we, 300, stop2, has_break),
             (ot_s, ot_e, 60, win_end, ot_s is not None and ot_e is not None)]
    out, after = [], None
    for s, e, lead, stop, on in slots:
        if not on:
            out.append((None, None))
            continue
        mid = (s + e) // 2
        usable = [p for p in ps if after is None or p[1] > after]
        ins = [p for p in usable if s - lead <= p[0] <= mid]
        inp = min(ins) if ins else None
        later = [p for p in usable if inp is None or p[2] > inp[1]]
        a = [p for p in later if mid < p[0] <= e]
        b = [p for p in later if e < p[0] <= stop]
        c = [p for p in later if inp is not None and p[0] <= stop]
        outp = max(a) if a else (min(b) if b else (max(c) if c else None))
        res = (inp[1] if inp else None, outp[2] if outp else None)
        out.append(res)
        after = res[1] or res[0] or after
    return out


def _model_repairs(slots, ps, midnight, ends):
    """The repairs in order, on [in, out] of the morning, afternoon and overtime slot."""
    s = [list(x) for x in slots]

    def lone(k, side):
        return s[k][side] is not None and s[k][1 - side] is None

    def between(low, high, which):
        found = [p for p in ps if None not in (low, high) and low < p[which] < high]
        return (min(found) if which == 1 else max(found))[which] if found else None

    for x, y in ((0, 1), (1, 2)):
        if lone(x, 0) and None not in s[y] and (spare := between(*s[y], 1)):
            s[x][1], s[y][0] = s[y][0], spare
    if lone(1, 0) and (out := between(s[1][0], s[2][0], 2)):
        s[1][1] = out
    for x, y in ((0, 1), (1, 2)):
        if lone(x, 0) and lone(y, 0):
            s[x][1], s[y][0] = s[y][0], None
    for x, y in ((0, 1), (1, 2)):
        if lone(x, 1) and lone(y, 1) and ends[y] is not None and (s[y][1] - midnight) // timedelta(minutes=1) >= ends[y] - 60:
            s[y][0], s[x][1] = s[x][1], None
    if lone(1, 1) and (found := between(s[0][1] or s[0][0], s[1][1], 1)):
        s[1][0] = found
    return [tuple(x) for x in s]


def test_slots_match_model(spark):
    ddf, minutes, leave = _inputs(spark, 23)
    got, changed = _spark_periods(periods.slot_punches(ddf, minutes, leave, P)), 0
    lists = {(r.employee_id, r.work_date): r
             for r in periods.day_punches(ddf, minutes, P, kept=False).collect()}
    for key, r in lists.items():
        ps = [(x.m, x.f, x.l) for x in r.ps]
        ot_s, ot_e = r.ot_after_start_min, r.ot_after_end_min
        slots = _model_slots(ps, r.ws, r.we, r.bs, r.be, ot_s, ot_e)
        repaired = _model_repairs(slots, ps, datetime.combine(key[1], datetime.min.time()), (None, r.we, ot_e))
        changed += repaired != slots
        exp = [p for p in repaired if p != (None, None)]
        assert got.get(key, []) == exp, (key, ps)
    assert changed > 5


def slots_of(spark, *times, fixed=None):
    """Slots of a made-up 08:00-17:00 day with a break at noon and overtime from 17:30 to 20:30."""
    midnight = datetime.combine(DAY0, datetime.min.time())
    at = [midnight + timedelta(hours=int(t[:-2]), minutes=int(t[-2:])) for t in times]
    days = spark.createDataFrame([("E", DAY0, 1, 480, 1020, 720, 780, 1050, 1230)], (
        "employee_id string, work_date date, shift_id int, ws int, we int, bs int, be int, ot_after_start_min int, ot_after_end_min int"))
    minutes = punches.punch_minutes(spark.createDataFrame([("E", t) for t in at], "employee_id string, ts timestamp_ntz"))
    leave = spark.createDataFrame([], "employee_id string, work_date date, leave_code string, leave_part int, hours double")
    found = periods.slot_punches(days, minutes, leave, P, fixed).orderBy("period").collect()
    return [(r.period, *[t and f"{t:%H%M}" for t in (r.in_ts, r.out_ts)]) for r in found]


def test_fixed_slots_stand(spark):
    assert slots_of(spark, "0755", "1205", "1255", "1705") == [(0, "0755", "1205"), (1, "1255", "1705")]
    midnight = datetime.combine(DAY0, datetime.min.time())
    fixed = spark.createDataFrame([("E", DAY0, 1, midnight + timedelta(hours=13), midnight + timedelta(hours=17))],
                                  "employee_id string, work_date date, period int, in_ts timestamp_ntz, out_ts timestamp_ntz")
    assert slots_of(spark, "0755", "1205", "1255", "1705", fixed=fixed) == [(0, "0755", "1205"), (1, "1300", "1700")]
