"""Column expressions for rule flags, scores, tiers and routing.

Scores are computed in ``decimal(3,2)`` so that sums of weights are exact
hundredths; they are cast to double only when stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimwright import rules as R

SCORE_TYPE = "decimal(3,2)"


def _dec(value: Decimal) -> Column:
    return F.lit(value).cast(SCORE_TYPE)


def structured_rule_flags() -> dict[str, Column]:
    """Rules r1-r5 on the claim row.  Exact and case-sensitive; NULL never fires."""
    low, high = R.ODD_HOURS
    predicates = {
        "r1": F.col("police_report_available").isin(*R.MISSING_POLICE_REPORT_VALUES),
        "r2": F.col("witnesses") == 0,
        "r3": F.col("total_claim_amount_usd") > F.lit(R.HIGH_AMOUNT_USD),
        "r4": (F.col("bodily_injuries") == 0) & (F.col("authorities_contacted") == R.AMBULANCE),
        "r5": F.col("incident_hour_of_the_day").between(low, high),
    }
    return {code: F.coalesce(pred, F.lit(False)) for code, pred in predicates.items()}


def with_rule_flags(df):
    """Add boolean columns r1..r5 to a claims frame."""
    return df.withColumns(structured_rule_flags())


def weighted_sum(flag_columns: dict[str, Column | str]) -> Column:
    """Exact sum of the weights of fired rules, as decimal(3,2), capped at 1.00."""
    weights = {code: weight for code, _, weight in R.RULES}
    total = None
    for code, flag in flag_columns.items():
        flag_col = F.col(flag) if isinstance(flag, str) else flag
        term = F.when(flag_col, _dec(weights[code])).otherwise(_dec(Decimal("0")))
        total = term if total is None else total + term
    return F.least(total, _dec(Decimal("1.00"))).cast(SCORE_TYPE)


def partial_score() -> Column:
    """Sum of the weights of the fired structured rules r1..r5 (0.00 to 0.85)."""
    return weighted_sum({code: code for code, _, _ in R.STRUCTURED_RULES})


def final_score(narrative_flag: Column | str = "r6") -> Column:
    """Weights of r1..r5 plus the narrative rule, exact, at most 1.00."""
    flags: dict[str, Column | str] = {code: code for code, _, _ in R.STRUCTURED_RULES}
    flags["r6"] = F.coalesce(
        F.col(narrative_flag) if isinstance(narrative_flag, str) else narrative_flag, F.lit(False)
    )
    return weighted_sum(flags)


def triage_tier(score: Column, amount: Column) -> Column:
    """First matching tier, highest first.  A NULL amount tiers on score alone."""
    band_low, band_high = R.MEDIUM_AMOUNT_BAND
    return (
        F.when(score >= _dec(R.CRITICAL_MIN_SCORE), F.lit(R.CRITICAL))
        .when((score >= _dec(R.HIGH_MIN_SCORE)) | (amount > F.lit(R.HIGH_AMOUNT_USD)), F.lit(R.HIGH))
        .when(
            (score >= _dec(R.MEDIUM_MIN_SCORE)) | amount.between(band_low, band_high),
            F.lit(R.MEDIUM),
        )
        .otherwise(F.lit(R.LOW))
    )


def routed_status(tier: Column) -> Column:
    """Processing status that a tier routes a claim to."""
    expr = None
    for tier_name, status in R.TIER_STATUS.items():
        expr = (F.when if expr is None else expr.when)(tier == tier_name, F.lit(status))
    return expr


def score_cents(score: Column) -> Column:
    """A decimal score in hundredths as an exact integer count of cents."""
    return (score * 100).cast("bigint")


def mean_cents_half_up(cents_sum: Column, count: Column) -> Column:
    """Mean of hundredths, rounded half up to 2 decimals, exactly, as double.

    Works in integer arithmetic: floor((2*s + n) / (2*n)) cents for s >= 0.
    The quotient is at most 101 and at least 1/(2n) away from the next integer,
    far above double precision for any realistic row count.
    """
    rounded = F.floor((cents_sum * 2 + count) / (count * 2))
    return (rounded.cast("decimal(20,0)") / 100).cast("double")


def mean_half_up(value: Column, decimals: int) -> Column:
    """Aggregate: mean of a double column rounded half up, computed in decimal."""
    return F.round(F.avg(value.cast("decimal(24,10)")), decimals).cast("double")
