"""candela: market-data bar loading and analytics as Spark DataFrame jobs.

Minute bars for equities, futures and options are loaded into month-partitioned
Parquet tables that keep every delivered version; reads and compaction pick the
latest version of each bar.  On those bars the package computes daily returns,
intraday volatility, coarser bars, sector and industry treemaps and
symbol-by-date grids, all from Spark's built-in functions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
