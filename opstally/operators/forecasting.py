"""Monthly account cost forecasts from a weighted ensemble of predictors fitted to history."""

from __future__ import annotations

import itertools
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get

from opstally.functions import money
from opstally.operators.costs import usage_period
from opstally.periods import add_months

# The previous month's net cost, the previous month's cost excluding one-off credits, and the
# three-month median (0 if the account had no charges in the previous month).
_PREDICTORS = (
    "net_1",
    "charges_1",
    "if(charges_1 > 0, sort_array(array(net_1, net_2, net_3))[1], 0)",
)
_LOOKBACK_MONTHS = 3
_WEIGHT_STEPS = 5


def forecast_month(line_items: DataFrame, month: date) -> DataFrame:
    """Return the forecast, previous and actual cost for each account billed before ``month``.

    The weights minimize absolute error over all earlier account-months. Costs are spiky, so
    squared error would be dominated by a few one-off fees.
    """
    features = _build_monthly_features(
        line_items.filter(f"usage_date < DATE '{add_months(month, 1)}'"), month
    )
    weights = _grid_search_weights(features.filter(f"period < DATE '{month}'"))
    return (
        features.withColumn("weights", weights)
        .filter(f"period = DATE '{month}'")
        .selectExpr(
            "account_id",
            "previous_cost",
            "actual_cost",
            f"{_weighted_forecast_sql()} AS forecast_cost",
        )
    )


def _build_monthly_features(line_items: DataFrame, target_month: date) -> DataFrame:
    """Build account ``predictors`` for ``target_month`` and each month following a billed one."""
    account_history = (
        line_items.groupBy("account_id", usage_period())
        .agg(
            F.sum("amortized_cost").alias("net"),
            money.sum_charges("amortized_cost").alias("charges"),
        )
        .groupBy("account_id")
        .agg(expr("map_from_entries(collect_list((period, (net, charges)))) AS billed"))
    )
    # All predictors are 0 in any other month, so those months cannot affect the fitted weights.
    feature_months_sql = f"""array_union(
        transform(map_keys(billed), month -> add_months(month, 1)), array(DATE '{target_month}'))"""
    account_months = account_history.filter(
        f"array_min(map_keys(billed)) < DATE '{target_month}'"
    ).selectExpr("*", f"explode({feature_months_sql}) AS period")
    lag_exprs = [
        f"coalesce(billed[add_months(period, -{lag})].{measure}, 0) AS {measure}_{lag}"
        for lag in range(_LOOKBACK_MONTHS + 1)
        for measure in ("net", "charges")
    ]
    return account_months.selectExpr("account_id", "period", *lag_exprs).selectExpr(
        "account_id",
        "period",
        "net_1 AS previous_cost",
        "net_0 AS actual_cost",
        f"CAST(array({', '.join(_PREDICTORS)}) AS array<double>) AS predictors",
    )


def _weighted_forecast_sql() -> str:
    return " + ".join(
        f"weights[{i}] * predictors[{i}]" for i in range(len(_PREDICTORS))
    )


def _grid_search_weights(training_df: DataFrame) -> Column:
    """Return the lowest-error weights on the grid. Ties or no history favour last month's cost."""
    grid = [
        f"array({', '.join(f'{step / _WEIGHT_STEPS}D' for step in steps)})"
        for steps in itertools.product(
            range(_WEIGHT_STEPS, -1, -1), repeat=len(_PREDICTORS)
        )
        if sum(steps) == _WEIGHT_STEPS
    ]
    # Sum errors as decimals so the result does not depend on row order.
    error_sql = f"sum(CAST(abs({_weighted_forecast_sql()} - actual_cost) AS decimal(38,4))) AS error"
    best_candidate = (
        training_df.selectExpr(
            "*", f"posexplode(array({', '.join(grid)})) AS (candidate, weights)"
        )
        .groupBy("candidate")
        .agg(expr(error_sql))
        .selectExpr("coalesce(min_by(candidate, (error, candidate)), 0)")
    )
    return get(expr(f"array({', '.join(grid)})"), best_candidate.scalar())
