"""bizlens: multi-tenant sales analytics and data-quality jobs on Spark.

Operators are functions from DataFrames to DataFrames (`bizlens.operators`);
named jobs over a folder of tables live in `bizlens.plans`; file readers and
writers in `bizlens.sources`; continuous imports in `bizlens.streaming`.
"""

__version__ = "0.1.0"
