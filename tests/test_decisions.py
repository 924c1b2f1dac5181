"""Score reasons, model settings, calibration, discounts and subgroups against their laws and brute force."""

from __future__ import annotations

import itertools
import math
import os
from fractions import Fraction

import numpy as np
import pytest

from churnwise.operators import models as mdl
from churnwise.operators.features import engineer_features
from churnwise.plans import segments
from churnwise.plans.common import labeled
from churnwise.operators.profiles import with_normalized_category
from tests.conftest import data_dir


FAST = [
    ("logistic_regression", "penalty 0", lambda: mdl.logistic_regression()),
    ("random_forest", "depth 3", lambda: mdl.random_forest(trees=10, depth=3)),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_subgroups_equal_exhaustive_search(spark, scale):
    found = {tuple(r) for r in segments.churn_subgroups(spark, data_dir(scale)).collect()}
    customers = engineer_features(with_normalized_category(labeled(spark, data_dir(scale)))).select("churned", *segments.TRAITS).toPandas()
    counts = {}
    for k in (1, 2, 3):
        for columns in itertools.combinations(segments.TRAITS, k):
            groups = customers.groupby(list(columns), dropna=True)["churned"].agg(["size", "sum"])
            for values, n, c in groups.itertuples():
                values = values if isinstance(values, tuple) else (values,)
                names = tuple(f"{a}={v if isinstance(v, str) else int(v)}" for a, v in zip(columns, values))
                counts[names] = int(n), int(c)
    total, churned = len(customers), int(customers["churned"].sum())
    want = set()
    for names, (n, c) in counts.items():
        if len(names) == 1 or 100 * n < total or not c or Fraction(c, n) < Fraction(3 * churned, 2 * total):
            continue
        parts = [p for k in range(1, len(names)) for p in itertools.combinations(names, k)]
        if all(Fraction(c, n) > Fraction(counts[p][1], counts[p][0]) for p in parts):
            want.add(("; ".join(names), n, c, c / n))
    assert found == want and want
