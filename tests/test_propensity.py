"""Order predictions against the same model fitted row by row in numpy."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from clickpath.operators.retention import PENALTY, purchase_propensity

from tests.helpers import clean_frame

START = dt.datetime(2022, 4, 1)
DAY = 86_400


def _features(events, moment):
    times = sorted(t for t, _ in events if t <= moment)
    sessions = 1 + sum(b - a > 480 for a, b in zip(times, times[1:]))
    orders, carts = (
        sum(k == kind and t <= moment for t, k in events) for kind in ("placed_order", "add_product_to_cart")
    )
    return [math.log1p(sessions), math.log1p(orders), math.log1p(carts), (moment - times[-1]) / DAY]


def _by_hand(customers):
    """Newton's method on the penalised mean log loss."""
    end = max(t for events in customers.values() for t, _ in events)
    cut = end - 7 * DAY
    known = [e for e in customers.values() if any(t <= cut for t, _ in e)]
    x = np.array([_features(e, cut) for e in known])
    y = np.array([any(k == "placed_order" and t > cut for t, k in e) for e in known], float)
    mean, deviation = x.mean(0), x.std(0)

    def design(rows):
        scaled = np.where(deviation > 1e-12, (rows - mean) / np.where(deviation > 1e-12, deviation, 1), 0)
        return np.hstack([np.ones((len(rows), 1)), scaled])

    a, w, penalty = design(x), np.zeros(5), np.diag([0, *[2 * PENALTY] * 4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        hessian = a.T @ (a * (p * (1 - p))[:, None]) / len(y) + penalty
        w -= np.linalg.solve(hessian + 1e-15 * np.eye(5), a.T @ (p - y) / len(y) + penalty @ w)
    now = design(np.array([_features(e, end) for e in customers.values()]))
    return dict(zip(customers, 1 / (1 + np.exp(-now @ w))))


def _frame(spark, customers):
    rows = [(c, t, k) for c, events in customers.items() for t, k in events]
    return clean_frame(
        spark, [(i, c, (START + dt.timedelta(seconds=t)).isoformat(), k) for i, (c, t, k) in enumerate(rows)]
    )


@pytest.mark.parametrize("carts", [True, False])
def test_probabilities_match_a_fit_by_hand(spark, tmp_path, carts):
    rng = random.Random(5)
    kinds = ["page_view"] * 6 + ["placed_order"] + ["add_product_to_cart"] * (2 if carts else 0)
    customers = {}
    for c in range(150):
        first = rng.choice([0, 5, 15]) * DAY
        times = [first + rng.randrange(0, 20 * DAY - first) for _ in range(rng.randint(1, 12))]
        times += [t + rng.choice([0, 480, 481]) for t in times[:2]]
        customers[str(c)] = [(t, rng.choice(kinds)) for t in times]
    got = dict(purchase_propensity(_frame(spark, customers), f"{tmp_path}/customers").collect())
    expected = _by_hand(customers)
    assert got.keys() == expected.keys()
    assert max(abs(got[c] - expected[c]) for c in got) < 1e-6


def test_nothing_to_learn_gives_null(spark, tmp_path):
    customers = {"a": [(0, "page_view"), (9 * DAY, "page_view")], "b": [(DAY, "page_view")]}
    got = purchase_propensity(_frame(spark, customers), f"{tmp_path}/some").collect()
    assert sorted(map(tuple, got)) == [("a", None), ("b", None)]
    assert purchase_propensity(_frame(spark, customers).limit(0), f"{tmp_path}/none").collect() == []
