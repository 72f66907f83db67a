"""Records of one child despite typing errors, among twins and namesakes."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from nestwise.operators.linkage import likely_same_child

SCHEMA = "id long, site_id long, first_name string, last_name string, dob date"


def invented_names(rng, n):
    return ["".join(rng.choice(("ba", "ke", "li", "mo", "nu", "ra", "so", "ti", "vé")) for _ in range(4)).title()
            for _ in range(n)]


@pytest.fixture(scope="module")
def found(spark):
    """1,200 invented children at two sites, every tenth entered again with an
    error, and twins of every fifteenth."""
    rng = random.Random(5)
    firsts, lasts = invented_names(rng, 300), invented_names(rng, 200)
    rows, same = [], set()
    for k in range(1, 1201):
        first, last = rng.choice(firsts), rng.choice(lasts)
        dob = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randrange(1500))
        rows.append((k, 1 + (k % 4 == 0), first, last, dob))
        if k % 10 == 0:
            slips = [(first[:2] + first[3:], last, dob), (first, last[0] + last[2] + last[1] + last[3:], dob),
                     (last, first, dob), (first, last, dob + dt.timedelta(days=1)),
                     (f" {first.upper()} ", last.lower(), dob)]
            rows.append((k + 5000, rows[-1][1], *slips[k // 10 % 5]))
            same.add((k, k + 5000))
        if k % 15 == 7:
            rows.append((k + 9000, rows[-1][1], rng.choice([f for f in firsts if f != first]), last, dob))
    odd = [(20_001, 1, None, "X", dt.date(2024, 1, 1)), (20_002, 1, "", "X", dt.date(2024, 1, 1)),
           (20_003, 1, "Y", "X", None), (20_004, 1, "Y", "X", None), rows[9], rows[9]]
    return same, likely_same_child(spark.createDataFrame(rows + odd, SCHEMA)).collect()


def test_mistyped_records_are_found_and_twins_are_not(found):
    same, got = found
    pairs = {(r["id_a"], r["id_b"]) for r in got}
    assert len(pairs) == len(got)
    assert len(pairs & same) >= 0.95 * len(same)
    assert len(pairs & same) >= 0.95 * len(pairs)
    assert all(0.5 < r["match_probability"] <= 1 for r in got)


def test_few_or_no_children(spark):
    day = dt.date(2024, 3, 4)
    assert likely_same_child(spark.createDataFrame([], SCHEMA)).count() == 0
    alone = [(1, 1, "Ann", "Lee", day), (2, 2, "Ann", "Lee", day), (3, 1, "Bob", "Ray", day)]
    assert likely_same_child(spark.createDataFrame(alone, SCHEMA)).count() == 0
