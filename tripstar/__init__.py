"""tripstar: taxi-trip analytics on Spark.

Profiles raw trip deliveries, cleans and flags them, loads a validated star
schema and answers demand, revenue, payment, airport and corridor questions as
DataFrames, batch or streaming.
"""

__version__ = "0.1.0"
