"""Console jobs compared with DuckDB SQL, plus the documented date-search examples."""

from __future__ import annotations

import datetime as dt

import pytest

from frontdesk.operators.sessions import match_searches, search_keys


EXAMPLES = {
    "12": "ac", "2023": "a", "Aug": "ab", "ma": "cd", "m_y": "d", "45": "abcd", "0": "abcd", "/": "abcd",
    "12/8": "a", "/8": "ab", "12/3/24": "c", "//2024": "bcd", "12x/8": "a", "12x": "", "0012": "", None: "abcd",
}


def test_date_search_examples(spark):
    sessions = spark.createDataFrame(
        [(1, 1, dt.date(2023, 8, 12)), (2, 1, dt.date(2024, 8, 1)), (3, 1, dt.date(2024, 3, 12)),
         (4, 1, dt.date(2024, 5, 31))], "session_id bigint, clinic_id bigint, session_date date")
    items = list(EXAMPLES.items())
    searches = spark.createDataFrame([(i, 1, s) for i, (s, _) in enumerate(items)],
                                     "search_id bigint, clinic_id bigint, search string")
    got = {}
    for r in match_searches(search_keys(searches), sessions).collect():
        got.setdefault(r.search_id, set()).add("abcd"[r.session_id - 1])
    for i, (s, want) in enumerate(items):
        assert got.get(i, set()) == set(want), s
