"""Bank statement analytics on Spark: from statement files to ledgers, reports and forecasts."""

__version__ = "0.1.0"
