"""Streams equal their batch twins across micro-batches and a restart."""

from __future__ import annotations

import os

import pandas as pd
from rackline.streaming import packed
from tests.builders import rows


def _feed(df, folder, cuts, column, first=0):
    """Write each cut as one file under ``folder``, named in arrival order."""
    for i, (low, high) in enumerate(cuts, first):
        df.where(f"{column} between {low} and {high}").coalesce(1).write.parquet(f"{folder}/p{i:03d}")


def _state_rows(query) -> int:
    query.awaitTermination()
    return sum(o.numRowsTotal for o in query.lastProgress.stateOperators)


class _State:
    """Stands in for the state of one group."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_new_lines_leave_a_group_as_one_row():
    state, lines = _State(), pd.DataFrame({"_group": 1, "cents": range(5000), "_id": range(5000)})
    for part, new in ((lines[:3000], 3000), (lines[2000:], 2000), (lines, 0)):
        out = [o for o in packed._first_arrivals((1,), iter([part]), state) if len(o)]
        assert [len(o) for o in out] == [1] * bool(new)
        assert sum(len(o["cents"][0]) for o in out) == new
