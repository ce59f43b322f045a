"""The three-branch risk rule and the probability tiers.

The rule looks at the true label, the amount and the elapsed time of a
transaction; the first branch that matches sets the score, the tier and the
predicted class.  The tiers of a model's fraud probability use two cut-offs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskflow.columns import HIGH_RISK, MEDIUM_RISK, NORMAL


@dataclass(frozen=True)
class RiskRule:
    """Constants of the rule.

    Branch 1 (label is fraud): ``high_base + min(amount / high_divisor, high_cap)``.
    Branch 2 (``amount > amount_threshold``, strictly):
    ``medium_base + min(amount / medium_divisor, medium_cap)``.
    Branch 3: ``normal_base + min((time mod time_modulus) / normal_divisor, normal_cap)``
    with a non-negative modulus.  Every score is finally capped at ``score_cap``.
    """

    high_base: float = 0.95
    high_divisor: float = 50000.0
    high_cap: float = 0.04
    amount_threshold: float = 800.0
    medium_base: float = 0.55
    medium_divisor: float = 10000.0
    medium_cap: float = 0.20
    time_modulus: float = 100.0
    normal_base: float = 0.01
    normal_divisor: float = 1000.0
    normal_cap: float = 0.1
    score_cap: float = 0.999


DEFAULT_RULE = RiskRule()


def missing_as_zero(c: Column) -> Column:
    """Null and NaN read as 0, the value an absent message field defaults to."""
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def rule_columns(
    label: Column, amount: Column, time_s: Column, rule: RiskRule = DEFAULT_RULE
) -> tuple[Column, Column, Column]:
    """Score, risk tier and 0/1 prediction of the rule.

    The inputs must already be free of nulls and NaN (see :func:`missing_as_zero`),
    otherwise ``least`` would skip a null and ``NaN > threshold`` would be true.
    """
    is_fraud = label == F.lit(1)
    is_large = amount > F.lit(rule.amount_threshold)
    high = F.lit(rule.high_base) + F.least(amount / F.lit(rule.high_divisor), F.lit(rule.high_cap))
    medium = F.lit(rule.medium_base) + F.least(
        amount / F.lit(rule.medium_divisor), F.lit(rule.medium_cap)
    )
    normal = F.lit(rule.normal_base) + F.least(
        F.pmod(time_s, F.lit(rule.time_modulus)) / F.lit(rule.normal_divisor),
        F.lit(rule.normal_cap),
    )
    raw = F.when(is_fraud, high).when(is_large, medium).otherwise(normal)
    score = F.least(raw, F.lit(rule.score_cap))
    tier = F.when(is_fraud, F.lit(HIGH_RISK)).when(is_large, F.lit(MEDIUM_RISK)).otherwise(F.lit(NORMAL))
    prediction = F.when(is_fraud | is_large, F.lit(1)).otherwise(F.lit(0))
    return score, tier, prediction


def probability_tier(score: Column, medium: float = 0.5, high: float = 0.8) -> Column:
    """Tier of a probability; both cut-offs inclusive, null or NaN is ``NORMAL``.

    Spark orders NaN above every number, so NaN is turned into null first.
    """
    clean = F.nanvl(score, F.lit(None).cast("double"))
    return (
        F.when(clean >= F.lit(high), F.lit(HIGH_RISK))
        .when(clean >= F.lit(medium), F.lit(MEDIUM_RISK))
        .otherwise(F.lit(NORMAL))
    )


def positive_prediction(score: Column, threshold: float = 0.5) -> Column:
    """1 when the fraud probability is above ``threshold``, strictly, else 0 (NaN too)."""
    clean = F.nanvl(score, F.lit(None).cast("double"))
    return F.when(clean > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
