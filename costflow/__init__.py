"""costflow: order, inventory and costing analytics for a small manufacturer, on Spark.

The package turns uploaded sales, purchase and bill-of-materials rows into stored
tables, values stock at moving-average cost, plans material needs, rolls up product
cost from configurable rules and reports profit. Every operator is a function from
DataFrames to DataFrames; jobs in ``costflow.plans`` read a folder of Parquet tables
and compose them.
"""

__version__ = "0.1.0"
