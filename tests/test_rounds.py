"""Assigning many employees' days at once gives what each would get alone."""

import numpy as np
import pyarrow as pa
import pytest

from shiftwise.functions.batches import whole_keys
from shiftwise.operators import assignment
from shiftwise.operators.rounds import NONE, Days


def test_batches_never_split_an_employee():
    batches = [pa.RecordBatch.from_pydict({"k": k}) for k in (["a", "a", "b"], ["b", "b"], ["b", "c"], ["d"])]
    assert [t["k"].to_pylist() for t in whole_keys(iter(batches), "k", 2)] == [["a", "a"], ["b", "b", "b", "b"], ["c"], ["d"]]


@pytest.mark.parametrize("passes", [0, 2])
def test_many_runs_at_once_equal_single_ones(passes):
    """Random made-up punches: rounds over all runs together settle each as if it were alone."""
    rng, us, p = np.random.default_rng(7), 60_000_000, assignment.Params()
    shifts = [{"shift_code": c, "is_office": o, "ws": ws, "we": we, "bs": bs, "be": be, "std_min": std, "is_night": we > 1440}
              for c, o, ws, we, bs, be, std in (("D", False, 480, 1020, 720, 780, 480), ("D", True, 480, 1020, 720, 780, 480),
                                                ("E", False, 840, 1320, 1320, 1320, 480), ("N", False, 1320, 1800, 1800, 1800, 480),
                                                ("L", False, 420, 1140, 1140, 1140, 720))]
    runs = []
    for _ in range(60):
        n = int(rng.integers(1, 9))
        times = np.unique(rng.integers(0, 1440 * n, 3 * n))
        runs.append([[(int(t - 1440 * d), int(t) * us, int(t) * us + 5) for t in times if -720 <= t - 1440 * d <= 3240] for d in range(n)])
    days = [d for r in runs for d in r]
    flat = np.array([x for d in days for x in d], np.int64).reshape(-1, 3)
    sat, modal = rng.random(len(days)) < .3, rng.random((len(days), len(shifts))) < .2
    modal[:, 1] = modal[:, 0]  # one code
    midnights = np.array([1440 * us * i for r in runs for i in range(len(r))])
    fixed = np.zeros(len(days), bool)
    found = Days(shifts, p, np.repeat(np.arange(len(runs)), [len(r) for r in runs]), np.r_[0, np.cumsum([len(d) for d in days])],
                 *flat.T, sat, modal)
    found.settle()
    again = found.reassign(midnights, np.zeros(len(days), np.int64), fixed, passes)
    i = 0
    for r in runs:
        ctx = [(bool(sat[j]), {s["shift_code"] for s, on in zip(shifts, modal[j]) if on}, None) for j in range(i, i + len(r))]
        alone, redone = assignment.reassign_run(r, midnights[i:i + len(r)].tolist(), shifts, p, passes, ctx)
        for (s, came, left, score, worked, number), k in zip(alone, redone):
            assert (shifts[found.shift[i]], *(None if t == NONE else t for t in (found.came[i], found.left[i])), found.score[i],
                    found.worked[i], found.round[i], again[i]) == (s, came, left, score, worked, number, k)
            i += 1
