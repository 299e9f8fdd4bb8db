"""Price-chain analytics on Spark.

Turns versioned, wide statistical price releases (farm-gate, wholesale, retail
and consumer price index) into long monthly and quarterly panels, measures the
producer's share of the store price and the middle of the chain, checks the
data, and publishes Parquet marts.  Every operator is a DataFrame transformation
that runs for all items and places at once.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
