"""layercake: a layered e-commerce warehouse on Spark.

Raw extracts (ODS) of categories, users, products and orders are cleaned into
a star schema (DWD) with Type 1 and Type 2 dimensions and an order fact,
summarised per user and product per day (DWS), and published as one KPI row per
day (ADS). Every operator is a function from DataFrames to a DataFrame built
from Spark's own column expressions, joins, windows and aggregates.
"""

__version__ = "0.1.0"
