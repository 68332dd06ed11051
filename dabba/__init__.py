"""dabba: food-delivery marketplace analytics on Apache Spark.

Reports, audits, loaders and streaming jobs over six tables (customers,
restaurants, riders, food_orders, deliveries and the order_updates status
feed).  Every report is a lazy DataFrame transformation built from Spark's
built-in functions, so Catalyst prunes columns, pushes filters into the
Parquet scans and plans the shuffles.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
