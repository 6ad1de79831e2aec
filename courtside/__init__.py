"""Season-level basketball statistics on Spark.

Ingests landed responses of a statistics service into a partitioned season
store, builds Base/Advanced profiles of players and teams, and answers rosters,
team lists, head-to-head comparisons and reports for every team and season in
one plan.
"""

__version__ = "0.1.0"
