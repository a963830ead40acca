"""Multi-currency household finance on Spark: ledgers, balances, gains and spending categories."""

__version__ = "0.1.0"
