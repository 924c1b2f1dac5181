"""Column builders for the twelve behavioural features.

Each builder returns a JVM-side ``Column`` (whole-stage codegen, no Python per
row). Thresholds are parameters; the defaults are the model's settings.
Rounding is half up, as Spark's ``round`` does. Division uses ``try_divide``
so a zero denominator yields null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(x: ColumnOrName) -> Column:
    return F.col(x) if isinstance(x, str) else x


def normalize_text(x: ColumnOrName) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    return F.lower(F.regexp_replace(_c(x), r"^\s+|\s+$", ""))


def flag(condition: Column) -> Column:
    """1 when ``condition`` holds, else 0 (also when it is null)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def spend_per_item(amount: ColumnOrName = "purchase_amount", qty: ColumnOrName = "quantity") -> Column:
    """Amount per item, 2 decimals; null when quantity is 0 or either side is null."""
    return F.round(F.try_divide(_c(amount), _c(qty)), 2)


def return_rate(returns: ColumnOrName = "returns", purchases: ColumnOrName = "total_past_purchases") -> Column:
    """Returns per (past purchases + 1), 4 decimals."""
    return F.round(F.try_divide(_c(returns), _c(purchases).cast("bigint") + 1), 4)


def is_high_spender(amount: ColumnOrName = "purchase_amount", above: float = 100) -> Column:
    return flag(_c(amount) > above)


def is_inactive(days: ColumnOrName = "days_since_last_purchase", above: int = 90) -> Column:
    return flag(_c(days) > above)


def is_low_rating(rating: ColumnOrName = "rating", at_most: int = 2) -> Column:
    return flag(_c(rating) <= at_most)


def is_frequent_buyer(purchases: ColumnOrName = "total_past_purchases", above: int = 20) -> Column:
    return flag(_c(purchases) > above)


def is_high_returner(returns: ColumnOrName = "returns", above: int = 5) -> Column:
    return flag(_c(returns) > above)


# Weights of the engagement score: past purchases, rating, recency (365 - days),
# review length and returns.
ENGAGEMENT_WEIGHTS = (0.3, 0.3, 0.01, 0.01, 0.5)


def engagement_score(
    purchases: ColumnOrName = "total_past_purchases",
    rating: ColumnOrName = "rating",
    days: ColumnOrName = "days_since_last_purchase",
    review_length: ColumnOrName = "review_length",
    returns: ColumnOrName = "returns",
    weights: tuple[float, float, float, float, float] = ENGAGEMENT_WEIGHTS,
) -> Column:
    """Weighted engagement, 2 decimals; null when any input is null; can be negative."""
    w_p, w_r, w_d, w_l, w_ret = weights
    recency = F.lit(365).cast("bigint") - _c(days)
    raw = (
        _c(purchases) * w_p
        + _c(rating) * w_r
        + recency * w_d
        + _c(review_length) * w_l
        - _c(returns) * w_ret
    )
    return F.round(raw, 2)


def purchase_year(date: ColumnOrName = "purchase_date") -> Column:
    return F.year(_c(date))


def purchase_month(date: ColumnOrName = "purchase_date") -> Column:
    return F.month(_c(date))


def purchase_day(date: ColumnOrName = "purchase_date") -> Column:
    """Day of week, Sunday 1 to Saturday 7."""
    return F.dayofweek(_c(date))


def log_purchase(amount: ColumnOrName = "purchase_amount") -> Column:
    """Natural log of (amount + 1), 4 decimals; null unless amount + 1 is positive."""
    return F.round(F.log(_c(amount) + 1), 4)


def feature_columns() -> dict[str, Column]:
    """The twelve features by output name, in the order they are appended."""
    return {
        "spend_per_item": spend_per_item(),
        "return_rate": return_rate(),
        "is_high_spender": is_high_spender(),
        "is_inactive": is_inactive(),
        "is_low_rating": is_low_rating(),
        "is_frequent_buyer": is_frequent_buyer(),
        "is_high_returner": is_high_returner(),
        "engagement_score": engagement_score(),
        "purchase_year": purchase_year(),
        "purchase_month": purchase_month(),
        "purchase_day": purchase_day(),
        "log_purchase": log_purchase(),
    }
