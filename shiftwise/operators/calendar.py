"""Calendar and leave: day types, generated leave and daily leave totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.config import Params
from shiftwise.functions import clean_code
from shiftwise.operators.scope import by_day, employee_days, status_in_force

# Leave codes left out of the calculator's leave totals (work from home /
# business-away time), and the one also left out of the start/end split.
NON_ABSENCE_CODES = ("FWC", "BZ")
SIDE_EXCLUDED_CODES = ("FWC",)


def approved_day_types(rosters: DataFrame) -> DataFrame:
    """Approved, non-null day types per employee-day (copies count once)."""
    return (rosters.where(F.col("day_type_approved") & F.col("day_type").isNotNull())
            .groupBy("employee_id", "work_date").agg(F.max("day_type").alias("approved_type")))


def holiday_types(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Adds ``holiday_type``: the greatest day type of the holidays dated that
    day for everyone (type -1) or for the employee's type.

    Two broadcast equi-joins on the small holiday table, one for wildcard
    rows and one for type rows, keep the day rows where they are.
    """
    everyone = F.broadcast(holidays.where(F.col("employee_type_id") == -1)
                           .groupBy(F.col("holiday_date").alias("work_date"))
                           .agg(F.max("day_type").alias("_h_all")))
    by_type = F.broadcast(holidays.where(F.col("employee_type_id") != -1)
                          .groupBy(F.col("holiday_date").alias("work_date"),
                                   F.col("employee_type_id"))
                          .agg(F.max("day_type").alias("_h_typ")))
    j = (days.join(everyone, "work_date", "left")
         .join(by_type, ["work_date", "employee_type_id"], "left"))
    return (j.withColumn("holiday_type", F.greatest("_h_all", "_h_typ"))
            .drop("_h_all", "_h_typ"))


def classify_days(employees: DataFrame, rosters: DataFrame, holidays: DataFrame,
                  status_history: DataFrame, params: Params, tracking_test: bool = True) -> DataFrame:
    """Day type of every employee-day of the window from hire on.

    First of: the approved roster day type; a holiday for the employee's
    type (only on tracked days when ``tracking_test``); 1 on a Sunday or
    Saturday the employee has off; else 0.  A weekly rest (1) then becomes
    the holiday's type when a holiday applies, even if approved.
    """
    days = employee_days(employees, params, ["employee_type_id", "saturday_off", "sunday_off"])
    days = holiday_types(days, holidays)
    if tracking_test:
        st = (status_in_force(status_history, params.window_start, params.window_end)
              .where(F.col("suspends_tracking")).select("employee_id", "work_date")
              .withColumn("_untracked", F.lit(True)))
        days = days.join(by_day(st), ["employee_id", "work_date"], "left")
        hol = F.when(F.col("_untracked").isNull(), F.col("holiday_type"))
    else:
        hol = F.col("holiday_type")
    days = days.join(by_day(approved_day_types(rosters)), ["employee_id", "work_date"], "left")
    dow = F.dayofweek("work_date")
    weekend = F.when(((dow == 1) & F.col("sunday_off")) | ((dow == 7) & F.col("saturday_off")),
                     F.lit(1))
    dt = F.coalesce(F.col("approved_type"), hol, weekend, F.lit(0))
    dt = F.when((dt == 1) & hol.isNotNull(), hol).otherwise(dt)
    return days.select("employee_id", "work_date", dt.cast("int").alias("day_type"))


def holiday_hours(part) -> F.Column:
    return (F.when(part.isin(1, 2), 4.0).when(part.isin(4, 5), 2.0).otherwise(8.0)).cast("double")


def holiday_leave(employees: DataFrame, holidays: DataFrame, rosters: DataFrame,
                  leave: DataFrame, params: Params) -> DataFrame:
    """Leave generated by holidays that carry a leave code.

    For employed days in the window whose holiday applies to everyone or to
    the employee's type (the type's own row winning), unless the day type is
    approved or the day already has leave.
    """
    days = employee_days(employees, params, ["employee_type_id", "terminate_date"])
    days = days.where(F.col("terminate_date").isNull() | (F.col("work_date") < F.col("terminate_date")))
    coded = holidays.where(F.col("leave_code").isNotNull())

    def rows(cond, keys, tag):
        return F.broadcast(coded.where(cond).select(
            F.col("holiday_date").alias("work_date"), *keys,
            F.struct(clean_code("leave_code").alias("leave_code"), "leave_part").alias(tag)))

    j = (days.join(rows(F.col("employee_type_id") == -1, [], "_all"), "work_date", "left")
         .join(rows(F.col("employee_type_id") != -1, ["employee_type_id"], "_typ"),
               ["work_date", "employee_type_id"], "left"))
    best = (j.withColumn("_h", F.coalesce("_typ", "_all")).where(F.col("_h").isNotNull()))
    approved = rosters.where(F.col("day_type_approved")).select("employee_id", "work_date")
    has_leave = leave.select("employee_id", "work_date")
    return (best.join(approved, ["employee_id", "work_date"], "left_anti")
            .join(has_leave, ["employee_id", "work_date"], "left_anti")
            .select("employee_id", "work_date", F.col("_h.leave_code").alias("leave_code"),
                    F.col("_h.leave_part").alias("leave_part"),
                    holiday_hours(F.col("_h.leave_part")).alias("hours")))


def status_leave(employees: DataFrame, rosters: DataFrame, holidays: DataFrame,
                 status_history: DataFrame, leave: DataFrame, params: Params) -> DataFrame:
    """Full-day leave for scheduled workdays under a status that suspends
    tracking, when tracking during leave is on and no hand-entered leave
    exists that day."""
    spark = employees.sparkSession
    schema = "employee_id string, work_date date, status_id int, leave_part int, hours double"
    if not params.tracking_during_leave:
        return spark.createDataFrame([], schema)
    st = (status_in_force(status_history, params.window_start, params.window_end)
          .where(F.col("suspends_tracking")).select("employee_id", "work_date", "status_id"))
    workdays = (classify_days(employees, rosters, holidays, status_history, params,
                              tracking_test=False)
                .where(F.col("day_type") == 0).select("employee_id", "work_date"))
    scheduled = rosters.select("employee_id", "work_date").distinct()
    manual = leave.where(~F.col("is_generated")).select("employee_id", "work_date")
    return (st.join(workdays, ["employee_id", "work_date"], "left_semi")
            .join(scheduled, ["employee_id", "work_date"], "left_semi")
            .join(manual, ["employee_id", "work_date"], "left_anti")
            .select("employee_id", "work_date", "status_id",
                    F.lit(3).alias("leave_part"), F.lit(8.0).alias("hours")))


def distinct_leave(leave: DataFrame) -> DataFrame:
    """Leave rows with exact copies dropped and codes normalised."""
    return leave.distinct().withColumn("leave_code", clean_code("leave_code"))


def daily_leave(leave: DataFrame) -> DataFrame:
    """Per employee-day leave summary.

    ``full_day`` any part 3; ``max_part``; ``absence_hours`` category-1
    hours; ``paid_hours`` hours times paid rate; ``start_hours`` parts 1 and
    4; ``end_hours`` parts 2 and 5.  Totals skip the non-absence codes, the
    start/end split only the work-from-home code.
    """
    lv = distinct_leave(leave).withColumn("hours", F.coalesce(F.col("hours"), F.lit(0.0)))
    counted = ~F.col("leave_code").isin(*NON_ABSENCE_CODES)
    sided = ~F.col("leave_code").isin(*SIDE_EXCLUDED_CODES)

    def total(cond, value=F.col("hours")):
        return F.coalesce(F.sum(F.when(cond, value)), F.lit(0.0))

    return lv.groupBy("employee_id", "work_date").agg(
        F.max(F.col("leave_part") == 3).alias("full_day"),
        F.max("leave_part").alias("max_part"),
        total(counted & (F.col("category") == 1)).alias("absence_hours"),
        total(counted, F.col("hours") * F.col("paid_rate")).alias("paid_hours"),
        total(sided & F.col("leave_part").isin(1, 4)).alias("start_hours"),
        total(sided & F.col("leave_part").isin(2, 5)).alias("end_hours"),
    )
