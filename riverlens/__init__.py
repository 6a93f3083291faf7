"""riverlens: water-quality monitoring analytics on Spark.

Samples measured at many monitoring sites over time are analysed with
DataFrame-in, DataFrame-out operators that treat every site and parameter as
grouping keys of one Spark plan: descriptive statistics, cross-tabs,
correlations, a relative water quality index, monthly resampling and rolling
statistics, trend and normality tests, decomposition, autocorrelation,
clustering, regression with Shapley attributions, CSV delivery ingest and
exports.
"""

from riverlens.functions.columns import INDEX_PARAMETERS, PARAMETERS

__all__ = ["PARAMETERS", "INDEX_PARAMETERS"]
