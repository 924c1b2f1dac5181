"""Rule-based churn risk and reproducible keyed random draws.

Randomness is a pure function of (seed, salt, key): the first 32 bits of
``md5('<seed>:<salt>:<key>')``. It does not depend on partitioning, task order
or retries, so a lost executor recomputes exactly the same draws, and any SQL
engine with md5 can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.functions.features import ColumnOrName, _c

# The churn-risk rule as (condition, weight in tenths): inactive over 90 days,
# rating at most 2, more than 5 returns, fewer than 5 past purchases.
RISK_RULES_TENTHS = (
    ("days_since_last_purchase", ">", 90, 3),
    ("rating", "<=", 2, 3),
    ("returns", ">", 5, 2),
    ("total_past_purchases", "<", 5, 2),
)

_OPS = {
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


def rule_score(rules: list[tuple[Column, int]], scale: int = 10) -> Column:
    """Sum of integer weights of the rules that hold, clipped to [0, scale], over scale.

    Weights are whole units of 1/scale, so the score is the double nearest the
    exact sum with no accumulated floating error. A null condition adds nothing.
    """
    total = F.lit(0)
    for condition, weight in rules:
        total = total + F.when(condition, F.lit(weight)).otherwise(F.lit(0))
    clipped = F.greatest(F.lit(0), F.least(F.lit(scale), total))
    return clipped.cast("double") / F.lit(float(scale))


def churn_risk(rules=RISK_RULES_TENTHS) -> Column:
    """Churn risk in {0.0, 0.1, ..., 1.0} from the behaviour columns."""
    return rule_score([(_OPS[op](F.col(c), v), w) for c, op, v, w in rules])


def keyed_hash(key: ColumnOrName, salt: str, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of '<seed>:<salt>:<key>' as a bigint in [0, 2^32)."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), _c(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(key: ColumnOrName, salt: str, seed: int = 42) -> Column:
    """Uniform draw in (0, 1) keyed by (seed, salt, key)."""
    return (keyed_hash(key, salt, seed) + F.lit(0.5)) / F.lit(float(2**32))


def draw_label(prob: ColumnOrName, key: ColumnOrName, seed: int = 42, salt: str = "churned") -> Column:
    """0/1 draw that is 1 with probability ``prob``; reproducible per key."""
    return (keyed_uniform(key, salt, seed) < _c(prob)).cast("int")
