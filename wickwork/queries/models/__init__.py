"""Queries that fit a model and return its parameters, test errors or scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.models import anomalies, forecasts, shapes, volatility
from wickwork.queries.shared import read_prices, read_trades

FIRST_TEST_DAY = date(2022, 5, 2)
_VOLUMES = ("volume", "taker_buy_volume")


def return_path_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group two-hour return paths into eight clusters."""
    return shapes.cluster_return_paths(read_prices(spark, data_dir))


def return_path_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the 120 return horizons to three principal components."""
    return shapes.principal_components(read_prices(spark, data_dir))


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each symbol's one-minute returns and forecast the variance one step ahead."""
    return volatility.fit_garch(read_prices(spark, data_dir))


def multi_horizon_regression(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Fit a pooled linear regression for each of the 120 horizons and evaluate it on a later test period."""
    return forecasts.pooled_regression(
        read_prices(spark, data_dir, *_VOLUMES), test_from
    )


def walk_forward_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each symbol's 15-minute forecast daily on prior data and evaluate it on that day."""
    return forecasts.walk_forward_regression(read_prices(spark, data_dir, *_VOLUMES))


def direction_classifier(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict, for each minute of the test period, the probability that the price is higher five minutes later."""
    return forecasts.predict_direction_probabilities(
        read_prices(spark, data_dir, *_VOLUMES), test_from
    )


def unusual_trading_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each minute for anomalies against its pair's baseline, to flag manipulation and feed errors."""
    return anomalies.score_minute_anomalies(
        read_prices(spark, data_dir), read_trades(spark, data_dir)
    )
