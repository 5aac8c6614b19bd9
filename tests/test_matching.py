"""Misspelt records: the number of errors against a plain edit distance, and how often each number occurs."""

import math
from collections import Counter, defaultdict

from sparksynth.queries.generators import generate_columns
from sparksynth.queries.matching import COLUMNS, matching_test_set


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def evenly(counts: Counter, values) -> bool:
    n = counts.total()
    return counts.keys() <= set(values) and all(abs(counts[v] - n / 4) <= 4 * math.sqrt(n * 3 / 16) for v in values)


def test_errors_are_counted_exactly(spark, sf01):
    clean = {r.c_custkey: [r[c] for c in COLUMNS] for r in generate_columns(spark, sf01).collect()}
    rows = matching_test_set(spark, sf01).collect()
    people = defaultdict(list)
    for r in rows:
        values = [r[c] for c in COLUMNS]
        assert r.errors == sum(distance(a, b) for a, b in zip(clean[r.c_custkey], values)), (clean[r.c_custkey], r)
        assert not any("\n" in v or "\r" in v for v in values)
        people[r.c_custkey].append(tuple(values))
    assert people.keys() == clean.keys() and all(len(set(p)) == len(p) for p in people.values())
    assert evenly(Counter(len(p) - 1 for p in people.values()), range(4))
    errors = Counter(r.errors for r in rows)
    assert errors.pop(0) == len(clean) and evenly(errors, range(1, 5))
    keys = [r.c_custkey for r in sorted(rows, key=lambda r: r.record_id)]
    assert len({r.record_id for r in rows}) == len(rows)
    assert abs(sum(a < b for a, b in zip(keys, keys[1:])) / len(keys) - 0.5) < 0.05
    assert sorted(rows) == sorted(matching_test_set(spark, sf01).collect())
    assert sorted(rows) != sorted(matching_test_set(spark, sf01, 7).collect())
