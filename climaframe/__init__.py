"""climaframe: weather-station analytics as Spark DataFrame jobs.

Readers in ``sources`` turn the reading archives, the station registry, the region list and the raw feed into
typed DataFrames. ``functions`` holds column expressions (calendar keys, exact sums, great-circle distance,
kernels). ``operators`` holds DataFrame-to-DataFrame analytics, ``plans`` the jobs that read a folder of tables and
run one analysis end to end, and ``streaming`` the same analyses kept current as readings arrive.
"""

__version__ = "0.1.0"
