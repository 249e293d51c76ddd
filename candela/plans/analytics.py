"""Analytics on futures, options and whole histories, over the landed tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators.backtest import crossover_backtest
from candela.operators.coverage import session_gaps
from candela.operators.daily import daily_returns
from candela.operators.futures import continuous_series, spot_basis
from candela.operators.index import equal_weight_index
from candela.operators.metadata import list_symbols
from candela.operators.options import chain_open_interest, implied_volatility, volatility_index
from candela.operators.performance import period_performance, return_correlations
from candela.plans.dashboard import DEFAULT_LIST
from candela.plans.derivatives import latest_bars
from candela.plans.equity import equity_bars, equity_bars_at, plan_equity_load, read_equity_inputs
from candela.schemas import FUTURES_BARS, OPTIONS_BARS
from candela.session import work_root
from candela.sources.tables import read_input


def _futures(spark: SparkSession, root: str) -> DataFrame:
    return latest_bars(read_input(spark, root, "future_bars"), FUTURES_BARS)


def _options(spark: SparkSession, root: str) -> DataFrame:
    return latest_bars(read_input(spark, root, "option_bars"), OPTIONS_BARS)


def futures_daily_returns_at(spark: SparkSession, root: str) -> DataFrame:
    """Each futures contract's return within each day."""
    return daily_returns(_futures(spark, root), series=("symbol", "expiry"))


def futures_spot_basis_at(spark: SparkSession, root: str) -> DataFrame:
    """Every futures bar against the stock price known at its minute."""
    return spot_basis(_futures(spark, root), equity_bars_at(spark, root, keep_date=True))


def futures_continuous_series_at(spark: SparkSession, root: str) -> DataFrame:
    """One daily futures price series for each symbol, adjusted at every roll."""
    return continuous_series(_futures(spark, root))


def option_chain_open_interest_at(spark: SparkSession, root: str) -> DataFrame:
    """Open interest by strike and side on each day of each option chain."""
    return chain_open_interest(_options(spark, root))


def option_implied_volatility_at(spark: SparkSession, root: str) -> DataFrame:
    """The volatility implied by each option contract's last price of the day."""
    return implied_volatility(_options(spark, root), _futures(spark, root))


def option_volatility_index_at(spark: SparkSession, root: str) -> DataFrame:
    """The 30-day volatility that every underlying's option chain expects."""
    return volatility_index(_options(spark, root))


def universe_index_at(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's default list as one index, minute by minute."""
    members = list_symbols(read_input(spark, root, "index_lists"), DEFAULT_LIST)
    return equal_weight_index(equity_bars_at(spark, root, keep_date=True, symbols=members), members)


def equity_session_gaps_at(spark: SparkSession, root: str) -> DataFrame:
    """Session minutes without a stored bar on the days that the load requests cover."""
    requests, dump, candles = read_equity_inputs(spark, root)
    covered = plan_equity_load(requests, dump).coverage().select("symbol", "day")
    return session_gaps(covered, equity_bars(requests, dump, candles))


def period_performance_at(spark: SparkSession, root: str) -> DataFrame:
    """Total return and deepest fall of every stock over the whole period."""
    return period_performance(equity_bars_at(spark, root))


def return_correlations_at(spark: SparkSession, root: str) -> DataFrame:
    """How the daily returns of every two stocks move together."""
    work_root(spark)
    return return_correlations(equity_bars_at(spark, root, keep_date=True))


def crossover_backtest_at(spark: SparkSession, root: str) -> DataFrame:
    """Moving-average crossovers on every stock, for all pairs of window lengths."""
    return crossover_backtest(equity_bars_at(spark, root, keep_date=True))
