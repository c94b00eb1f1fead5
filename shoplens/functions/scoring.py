"""The popularity scores used by the shop and category rankings.

Operation order is fixed so results are reproducible bit for bit across engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the two terms of every popularity score: rating and relative spend.
RATING_WEIGHT = 0.7
SPEND_WEIGHT = 0.3
# Ratings are out of five.
MAX_SCORE = 5.0


def shop_popularity(score: Column, per_pay: Column, max_pay: Column) -> Column:
    """score ÷ 5 × 0.7 + per_pay ÷ max_pay × 0.3; NULL when max_pay is 0 or NULL.

    Callers decide how missing score and per_pay are treated before calling.
    """
    return (score / F.lit(MAX_SCORE)) * F.lit(RATING_WEIGHT) + F.try_divide(per_pay, max_pay) * F.lit(SPEND_WEIGHT)


def category_popularity(mean_score: Column, mean_spend: Column, max_spend: Column) -> Column:
    """0.7 × (mean score ÷ 5) + 0.3 × (mean spend ÷ max spend); NULL if a term is NULL or max is 0."""
    return F.lit(RATING_WEIGHT) * (mean_score / F.lit(MAX_SCORE)) + F.lit(SPEND_WEIGHT) * F.try_divide(
        mean_spend, max_spend
    )
