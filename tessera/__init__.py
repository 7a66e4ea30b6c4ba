"""tessera: batch exploratory analytics on Spark.

Readers for awkward flat files, cleaning and typing jobs, grouped statistics,
histograms, correlations, model fits and chart-ready tables, written as
DataFrame jobs so that Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
