"""ledgerlark: shared-ledger analytics on Spark.

Cleans and categorises bank transactions, splits costs between group members,
upserts costs, income, balances and investment cash flows in batch or from a
stream, converts currencies, flags likely duplicates and builds monthly
spending and savings reports.  Every operator is a function from DataFrames to
DataFrames; reading and writing happen at the edges (``sources`` and ``plans``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
