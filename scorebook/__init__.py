"""scorebook: league analytics and match forecasting on Spark.

Ball-by-ball match documents become scorecards, standings, point-in-time team
and player features, MLlib models, fixture forecasts and season projections,
all as DataFrame operators that process many leagues at once.
"""

__version__ = "0.1.0"
