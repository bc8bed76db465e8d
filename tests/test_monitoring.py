"""Flag-rate shifts, score drift, duplicate vendors and history entries; all rows are made up for the tests."""

import datetime as dt
import random
from itertools import combinations

import pytest

from paysentry.operators.duplicates import duplicate_vendors
from paysentry.operators.history import changed_entries

D = dt.date


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def _groups(vendors, max_edits):
    plain = {v: "".join(c for c in (n or "").lower() if c.isalpha() or c.isdecimal()) for v, n in vendors}
    group = {v: v for v in plain}
    for a, b in combinations(sorted(plain), 2):
        if plain[a] and plain[b] and _edits(plain[a], plain[b]) <= max_edits:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {v: new if g == old else g for v, g in group.items()}
    sizes = list(group.values())
    return {(v, g, sizes.count(g)) for v, g in group.items() if sizes.count(g) > 1}


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_vendors_equal_all_pairs(spark, max_edits):
    rng = random.Random(max_edits)
    names = [None, "", "?!", "a", "B", "É", "e", "Ünal & Co", "unal co", "ÜNAL-CO", "𝒳y", "xy", "long name " * 40, "long-name " * 40 + "s"]
    names += ["Common Trading " + "".join(rng.choice("abc1 ") for _ in range(rng.randrange(7))) for _ in range(120)]
    vendors = [(f"V{i:03d}", n) for i, n in enumerate(names)]
    rng.shuffle(vendors)
    df = spark.createDataFrame(vendors, "vendor_id string, vendor_name string")
    found = duplicate_vendors(df, max_edits).collect()
    assert {(r.vendor_id, r.group_id, r.group_size) for r in found} == _groups(vendors, max_edits)
    assert len(found) == len({r.vendor_id for r in found}) and all((r.vendor_id, r.vendor_name) in vendors for r in found)
    assert duplicate_vendors(df.limit(0), max_edits).count() == 0


def _distance(a, b):
    return max(abs(sum(x <= t for x in a) / len(a) - sum(x <= t for x in b) / len(b)) for t in {*a, *b})


def test_a_second_history_update_adds_nothing(spark):
    schema = "entry_id long, vendor_id string, valid_from date, category string, credit_tier string, is_active boolean, recorded_at timestamp_ntz"
    ts = dt.datetime(2024, 9, 30, 6)
    history = spark.createDataFrame([
        (1, "V1", D(2024, 1, 1), "IT", "A", True, ts), (2, "V1", D(2024, 1, 1), "IT", None, True, ts), (7, "V2", None, "IT", "A", True, ts),
        (4, "V3", D(2024, 10, 1), "IT", "A", True, ts), (5, "V4", D(2024, 9, 30), "IT", "A", True, ts), (6, "gone", D(2024, 1, 1), "IT", "A", True, ts)], schema)
    master = spark.createDataFrame([("V4", "IT ", "A", True), ("V3", "IT", "A", True), ("V2", "IT", "A", True), ("V1", "IT", None, True)],
                                   "vendor_id string, category string, credit_tier string, is_active boolean")
    new = changed_entries(master, history, ts)
    assert new.schema == history.schema or new.dtypes == history.dtypes
    assert sorted((r.entry_id, r.vendor_id, r.category) for r in new.collect()) == [(8, "V2", "IT"), (9, "V3", "IT"), (10, "V4", "IT ")]
    assert changed_entries(master, history.unionByName(new), ts).count() == 0
    assert [r.entry_id for r in changed_entries(master.limit(1), history.limit(0), ts).collect()] == [1]
