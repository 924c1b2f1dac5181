"""churnwise: customer-retention analytics on Spark.

Reads raw customer snapshots, landed CSV exports and scoring requests; keeps
the current customer table; profiles churn by segment; derives behavioural
features and a rule-based risk score; prepares model inputs; trains, scores and
compares logistic, random-forest and boosted-tree churn classifiers; and runs
the same jobs continuously with Structured Streaming.

Every operator is a DataFrame -> DataFrame function or a Column builder. The
caller owns the SparkSession; nothing here collects row-level data.
"""

__version__ = "0.1.0"
