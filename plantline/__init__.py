"""plantline: production-line quality analytics on Spark.

Wide, sparse per-product measurement tables go in; data-quality profiles,
route and timing features, failure rates, process maps, graph rankings,
product families, failure models, drift checks, scores, KPI tables and
handbook search come out.  Every operator is a DataFrame-in, DataFrame-out
function built on Spark SQL, MLlib and Structured Streaming.
"""

__version__ = "0.1.0"
