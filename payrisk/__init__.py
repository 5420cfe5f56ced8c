"""payrisk: payment-risk analytics on Spark.

Settles transfer requests against balances, screens transfers with fraud
rules, blocks repeat offenders, checks the integrity of the ledger tables and
answers analytical questions about risk, velocity, money flows and outliers.
Every operator is a DataFrame (or Structured Streaming) transformation.
"""

from payrisk.sources.tables import Tables, read_tables

__version__ = "0.1.0"

__all__ = ["Tables", "read_tables", "__version__"]
