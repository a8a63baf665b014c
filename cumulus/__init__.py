"""cumulus: Spark jobs for cumulative time series, country dimensions, map layers,
catalogue exploration, plot interaction logs and list calculators.

Every public function takes and returns Spark DataFrames (or Columns), so jobs compose
with ``DataFrame.transform`` and run unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
