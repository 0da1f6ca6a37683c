"""Every query that has a SQL statement of its result matches it, on the
regular tables and on the small tables with nulls, repeats and odd keys."""

import pytest

from shiftwise import jobs
from shiftwise.operators import has_reference_sql, reference_sql
from tests.conftest import data_dir
from tests.oracle import compare

NAMES = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
               and has_reference_sql(n))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, scale):
    loc = data_dir(scale)
    report = compare(getattr(jobs, name)(spark, loc), reference_sql(name), loc)
    assert report is None, report
