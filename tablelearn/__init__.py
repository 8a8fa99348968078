"""tablelearn: learning jobs over raw tables, written as Spark DataFrame plans.

Every public function takes and returns DataFrames. Training uses Spark SQL
aggregations and ``pyspark.ml``; scoring is expressed as column expressions so
it stays inside whole-stage code generation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
