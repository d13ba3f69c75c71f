"""Query entry points that run the analytics on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    comovement,
    corporate_actions,
    history,
    indicators,
    intraday,
    liquidity,
    market,
    momentum,
    resampling,
    sampling,
    sketches,
)
from tickloom.analytics.range_bars import build_range_bars
from tickloom.sources.dataset import open_input_table, load
from tickloom.sources.scratch import new_scratch_table


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 5-, 15- and 60-minute price bars."""
    return resampling.build_time_bars(load(spark, data_dir, "silver_ticks"))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's ticks into volume bars of about 50,000 shares."""
    return resampling.build_volume_bars(load(spark, data_dir, "silver_ticks"))


def price_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each day's ticks into bars that close once the price range reaches 0.5%."""
    return build_range_bars(load(spark, data_dir, "silver_ticks"))


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars by week and by month."""
    return resampling.build_calendar_bars(load(spark, data_dir, "gold_bars"))


def daily_vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover, VWAP and TWAP per day and symbol."""
    return intraday.compute_vwap_twap(load(spark, data_dir, "silver_ticks"))


def filled_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's last price onto a 15-minute grid for every session."""
    silver = load(spark, data_dir, "silver_ticks")
    return intraday.build_price_grid(silver, load(spark, data_dir, "trading_days"))


def trailing_tick_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing five-minute volume, VWAP and price range at each tick timestamp."""
    return intraday.compute_trailing_stats(load(spark, data_dir, "silver_ticks"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute log returns."""
    return intraday.realized_volatility(load(spark, data_dir, "silver_ticks"))


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between each BSE trade and the prevailing NSE price."""
    return intraday.exchange_spread(load(spark, data_dir, "silver_ticks"))


def intraday_volume_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean share of daily volume per 15-minute session slot."""
    silver = load(spark, data_dir, "silver_ticks")
    return intraday.volume_curve(silver, load(spark, data_dir, "trading_days"))


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each day's volume across price levels."""
    return intraday.volume_at_price(load(spark, data_dir, "silver_ticks"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity by date, sector and exchange, with all subtotals."""
    silver = load(spark, data_dir, "silver_ticks")
    return intraday.turnover_cube(silver, load(spark, data_dir, "listed_symbols"))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, overnight and 20-day returns and rolling volatility for every bar."""
    return history.returns_and_volatility(load(spark, data_dir, "gold_bars"))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, volatility bands and crossover signals on daily closes."""
    return history.moving_averages(load(spark, data_dir, "gold_bars"))


def unusual_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a symbol traded more than three times its recent median volume."""
    return history.detect_unusual_volume(load(spark, data_dir, "gold_bars"))


def adjusted_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust historical closes for splits and dividends so they are comparable over time."""
    gold = load(spark, data_dir, "gold_bars")
    return corporate_actions.adjusted_closes(
        gold, load(spark, data_dir, "corporate_actions")
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return history.compute_max_drawdowns(load(spark, data_dir, "gold_bars"))


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's one-day 95% value at risk and identify the days that breached it."""
    return history.value_at_risk(load(spark, data_dir, "gold_bars"))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD indicator."""
    return indicators.macd(load(spark, data_dir, "gold_bars"))


def rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index and average true range."""
    return indicators.compute_rsi_atr(load(spark, data_dir, "gold_bars"))


def trailing_stop_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades of a 20-day breakout strategy with a 10% trailing stop."""
    return indicators.backtest_breakout_strategy(load(spark, data_dir, "gold_bars"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers, losers and most traded symbols."""
    return market.rank_top_movers(load(spark, data_dir, "gold_bars"))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols and new 52-week highs and lows per day."""
    return market.compute_market_breadth(load(spark, data_dir, "gold_bars"))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted index per sector with a base level of 1000."""
    gold = load(spark, data_dir, "gold_bars")
    return market.sector_indices(gold, load(spark, data_dir, "listed_symbols"))


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's rolling market beta over its last 60 returns."""
    return market.rolling_betas(load(spark, data_dir, "gold_bars"))


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns between peer stocks."""
    gold = load(spark, data_dir, "gold_bars")
    return comovement.compute_peer_correlations(
        gold, load(spark, data_dir, "listed_symbols")
    )


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each sector's stocks into connected components of the correlation graph."""
    gold = load(spark, data_dir, "gold_bars")
    return comovement.cluster_by_correlation(
        gold, load(spark, data_dir, "listed_symbols")
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five approximate nearest neighbors by returns across the whole market."""
    return comovement.find_similar_symbols(load(spark, data_dir, "gold_bars"))


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's price and trade-size quantiles, for setting validation thresholds."""
    return sketches.trade_quantiles(load(spark, data_dir, "silver_ticks"))


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of each feed's trade-to-publication latency."""
    return sketches.feed_latency(load(spark, data_dir, "tick_messages"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols that account for more than 1% of all ticks."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "silver_ticks"))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trades and symbols per day, week and month from stored daily sketches."""
    silver = open_input_table(spark, data_dir, "silver_ticks")
    daily_sketches = sketches.store_daily_sketches(
        silver, new_scratch_table(spark, sketches.DAILY_SKETCHES)
    )
    return sketches.distinct_counts(daily_sketches)


def stratified_tick_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of five ticks per day and symbol, for spot checks."""
    return sampling.sample_per_day(load(spark, data_dir, "silver_ticks"))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buy and sell volume per day and symbol using the tick rule."""
    return liquidity.order_flow(load(spark, data_dir, "silver_ticks"))


def monthly_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's turnover, price impact and implied bid-ask spread per month."""
    return liquidity.compute_illiquidity_metrics(load(spark, data_dir, "gold_bars"))


def ex_date_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-adjusted returns for the five days before and after splits and dividends."""
    gold = load(spark, data_dir, "gold_bars")
    return corporate_actions.event_study(
        gold, load(spark, data_dir, "corporate_actions")
    )


def value_at_risk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each symbol's value at risk was breached at roughly the expected rate."""
    return history.backtest_value_at_risk(load(spark, data_dir, "gold_bars"))


def momentum_quintile_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns of quintile portfolios sorted by six-month momentum."""
    gold = load(spark, data_dir, "gold_bars")
    return momentum.momentum_portfolios(
        gold, load(spark, data_dir, "corporate_actions")
    )
