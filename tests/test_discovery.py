"""Dependencies and frequent sets against full searches; restated revenue against SQL."""

import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same
from tillroll.plans.pricing import REVENUE_RESTATEMENTS_SQL, revenue_restatements


def exceptions(rows, x, a):
    groups = defaultdict(Counter)
    for r in rows:
        groups[tuple(r[i] for i in x)][r[a]] += 1
    return len(rows) - sum(max(g.values()) for g in groups.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_restated_revenue(spark, request, which):
    data = request.getfixturevalue(which)
    assert_same(revenue_restatements(spark, data), data, REVENUE_RESTATEMENTS_SQL)
