"""shiftwise: time-and-attendance analytics on Spark.

Raw badge punches, rosters, shift definitions, calendars and leave records go
in; detected shifts, attendance periods, worked hours, late/early events,
overtime by rate band and night premiums come out.  Every stage is a plain
DataFrame function, so a run is a composition of them that Catalyst plans as
one job.
"""

__version__ = "0.1.0"
