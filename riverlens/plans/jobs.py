"""One job per analysis: read the monitoring tables from ``folder`` and run it.

Each job takes ``(spark, folder)`` plus optional keyword arguments that
override the analysis defaults, and returns a DataFrame. Jobs that write
files do so when called and return the rows they wrote.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlens.operators import cluster, compliance, correlate, describe, inference, learn, quality, restated, series, sites, ward
from riverlens.operators.samples import choose_sites
from riverlens.session import fresh_dir, materialize
from riverlens.sources import csv_files, deliveries, exports, tables


def _samples(spark: SparkSession, folder: str, sites: Iterable[int] | None) -> DataFrame:
    """The sample history of the chosen sites; None: all."""
    return choose_sites(tables.water_samples(spark, folder), sites)


def summary_stats(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.summary_stats(tables.water_samples(spark, folder), **kw)


def approx_summary_stats(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.approx_summary_stats(tables.water_samples(spark, folder), **kw)


def boxplot_stats(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.boxplot_stats(tables.water_samples(spark, folder), **kw)


def approx_boxplot_stats(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.approx_boxplot_stats(tables.water_samples(spark, folder), **kw)


def boxplot_outliers(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.boxplot_outliers(tables.water_samples(spark, folder), **kw)


def monthly_means(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.monthly_means(tables.water_samples(spark, folder), **kw)


def annual_means(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.annual_means(tables.water_samples(spark, folder), **kw)


def seasonal_means(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.seasonal_means(tables.water_samples(spark, folder), **kw)


def site_month_means(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.site_month_means(tables.water_samples(spark, folder), **kw)


def site_profiles(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.site_profiles(tables.water_samples(spark, folder), **kw)


def parameter_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return describe.parameter_coverage(tables.water_samples(spark, folder))


def time_series_points(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.time_series_points(tables.water_samples(spark, folder), **kw)


def dashboard_overview(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.dashboard_overview(tables.water_samples(spark, folder), **kw)


def flow_vs_parameter(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return describe.flow_vs_parameter(tables.water_samples(spark, folder), **kw)


# Correlations ---------------------------------------------------------------

def correlation_matrix(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return correlate.correlation_matrix(tables.water_samples(spark, folder), **kw)


def correlation_pairs(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return correlate.correlation_pairs(tables.water_samples(spark, folder), **kw)


def strong_correlations(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return correlate.strong_correlations(tables.water_samples(spark, folder), **kw)


def top_correlated_pairs(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return correlate.top_correlated_pairs(tables.water_samples(spark, folder), **kw)


def rank_correlation(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return correlate.rank_correlation(tables.water_samples(spark, folder), **kw)


# Scaling and the water quality index ----------------------------------------

def minmax_normalize(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return quality.minmax_normalize(tables.water_samples(spark, folder), **kw)


def water_quality_index(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return quality.water_quality_index(
        tables.water_samples(spark, folder), tables.parameter_catalog(spark, folder), **kw
    )


def wqi_site_ranking(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return quality.wqi_site_ranking(tables.water_samples(spark, folder), tables.parameter_catalog(spark, folder), **kw)


def wqi_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return quality.wqi_monthly(tables.water_samples(spark, folder), tables.parameter_catalog(spark, folder))


def radar_profile(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return quality.radar_profile(tables.water_samples(spark, folder), **kw)


def standardize_parameters(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return quality.standardize_parameters(tables.water_samples(spark, folder), **kw)


# Sites ------------------------------------------------------------------------

def site_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return sites.site_catalog(tables.water_samples(spark, folder))


def site_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return sites.site_name_conflicts(tables.water_samples(spark, folder), tables.monitoring_sites(spark, folder))


def selected_site_locations(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return sites.selected_site_locations(
        tables.water_samples(spark, folder), tables.monitoring_sites(spark, folder), **kw
    )


def default_sites(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return sites.default_sites(tables.water_samples(spark, folder), **kw)


def dedupe_samples(spark: SparkSession, folder: str) -> DataFrame:
    return sites.dedupe_samples(tables.water_samples(spark, folder))


# Monthly series and autocorrelation -------------------------------------------

def resample_monthly(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.resample_monthly(_samples(spark, folder, sites), **kw)


def interpolate_monthly(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.interpolate_monthly(_samples(spark, folder, sites), **kw)


def rolling_mean(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.rolling_mean(_samples(spark, folder, sites), **kw)


def rolling_std(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.rolling_std(_samples(spark, folder, sites), **kw)


def trendline_regression(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.trendline_regression(_samples(spark, folder, sites), **kw)


def seasonal_decomposition(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.seasonal_decomposition(_samples(spark, folder, sites), **kw)


def sampling_gaps(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.sampling_gaps(_samples(spark, folder, sites), **kw)


def series_eligibility(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.series_eligibility(_samples(spark, folder, sites), **kw)


def series_positions(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.series_positions(_samples(spark, folder, sites), **kw)


def autocorrelation(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.autocorrelation(_samples(spark, folder, sites), **kw)


def partial_autocorrelation(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return series.partial_autocorrelation(_samples(spark, folder, sites), **kw)


# Trend and normality tests ------------------------------------------------------

def mann_kendall_trend(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return inference.mann_kendall_trend(_samples(spark, folder, sites), **kw)


def trend_summary_by_parameter(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return inference.trend_summary_by_parameter(_samples(spark, folder, sites), **kw)


def shapiro_wilk(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return inference.shapiro_wilk(_samples(spark, folder, sites), **kw)


# Regression -------------------------------------------------------------------

def training_rows(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return learn.training_rows(_samples(spark, folder, sites), **kw)


def common_sample_dates(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    return learn.common_sample_dates(_samples(spark, folder, sites), **kw)


def chronological_split(
    spark: SparkSession, folder: str, test_fraction: float = 0.2, sites: Iterable[int] | None = None, **kw
) -> DataFrame:
    rows = learn.training_rows(_samples(spark, folder, sites), **kw)
    return learn.chronological_split(rows, test_fraction).select("sample_id", "position", "is_test")


def _linear(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> learn.LinearWorkflow:
    return learn.LinearWorkflow(_samples(spark, folder, sites), **kw)


def train_linear_model(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return _linear(spark, folder, **kw).coefficients()


def predict_holdout(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return _linear(spark, folder, **kw).predictions()


def regression_metrics(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return learn.regression_metrics(_linear(spark, folder, **kw).predictions(), "linear")


def shap_values(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return _linear(spark, folder, **kw).shap()


def shap_importance(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return learn.shap_importance(_linear(spark, folder, **kw).shap())


def shap_decision_path(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return learn.shap_decision_path(_linear(spark, folder, **kw).shap())


def _tree_split(spark: SparkSession, folder: str, inputs=None, target: str = learn.DEFAULT_TARGET, sites=None):
    wf_inputs, wf_target = learn._check(inputs, target)
    rows = learn.training_rows(_samples(spark, folder, sites), wf_inputs, wf_target)
    split = learn.chronological_split(rows)
    return split, wf_inputs, wf_target


def train_random_forest(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Feature importances of a 100-tree forest fitted on the earlier four fifths."""
    split, ins, tgt = _tree_split(spark, folder, **kw)
    model = learn.fit_random_forest(split.filter(~F.col("is_test")), ins, tgt)
    return learn.importances(model, ins, "random_forest", spark)


def train_boosted_trees(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Feature importances of 100 boosting rounds fitted on the earlier four fifths."""
    split, ins, tgt = _tree_split(spark, folder, **kw)
    model = learn.fit_boosted_trees(split.filter(~F.col("is_test")), ins, tgt)
    return learn.importances(model, ins, "boosted_trees", spark)


def model_comparison(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Held-out n, RMSE and R^2 of the linear, forest and boosted models on one split."""
    split, ins, tgt = _tree_split(spark, folder, **kw)
    split = materialize(split)
    fit_rows = split.filter(~F.col("is_test"))
    test_rows = split.filter(F.col("is_test"))
    linear = learn.fit_least_squares(fit_rows, ins, tgt)
    lin_pred = test_rows.select(
        "sample_id", "sampled_at", F.col(tgt).alias("actual"), learn._prediction(linear).alias("predicted")
    )
    rf = learn.fit_random_forest(fit_rows, ins, tgt)
    gbt = learn.fit_boosted_trees(fit_rows, ins, tgt)
    return (
        learn.regression_metrics(lin_pred, "linear")
        .unionByName(learn.regression_metrics(learn.tree_predictions(rf, test_rows, ins, tgt), "random_forest"))
        .unionByName(learn.regression_metrics(learn.tree_predictions(gbt, test_rows, ins, tgt), "boosted_trees"))
    )


# Deliveries ---------------------------------------------------------------------

def _ingest_to(spark: SparkSession, folder: str, out_dir: str | None) -> str:
    """Parse the deliveries and write typed rows and quarantined lines below ``out_dir``."""
    out = out_dir or fresh_dir(spark, "ingest")
    c = deliveries.classified(tables.sample_files(spark, folder), tables.parameter_catalog(spark, folder))
    c = materialize(c)
    deliveries.typed_rows(c).write.mode("errorifexists").parquet(f"{out}/typed")
    deliveries.rejected_lines(c).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return out


def ingest_sample_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every accepted delivery line, as written to ``<out>/typed``."""
    return spark.read.parquet(f"{_ingest_to(spark, folder, out_dir)}/typed")


def quarantine_sample_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rejected delivery lines with their reason, as written to ``<out>/quarantine``."""
    return spark.read.parquet(f"{_ingest_to(spark, folder, out_dir)}/quarantine")


def delivery_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.validation_report(tables.sample_files(spark, folder), tables.parameter_catalog(spark, folder))


def merge_deliveries_into_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the parsed deliveries into the history and publish the merged table as the next version below ``out_dir``."""
    files = tables.sample_files(spark, folder)
    typed, _ = deliveries.ingest(files, tables.parameter_catalog(spark, folder))
    merged = deliveries.merge_into_history(tables.water_samples(spark, folder), typed, files)
    return exports.publish_version(spark, merged, f"{out_dir or fresh_dir(spark, 'history')}/water_samples")


def restated_month_means(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means that the deliveries add or revise, with count and mean before and after the merge."""
    files = tables.sample_files(spark, folder)
    typed, _ = deliveries.ingest(files, tables.parameter_catalog(spark, folder))
    return restated.restated_month_means(tables.water_samples(spark, folder), typed, files)


def load_csv_folder(spark: SparkSession, path: str, catalog: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load the plain CSV files under ``path``: typed rows to ``<out>/samples``, rejected lines to ``<out>/rejected``."""
    out = out_dir or fresh_dir(spark, "csv_folder")
    found = csv_files.read_csv_folder(spark, path, catalog)
    found.accepted.drop("line_id").write.mode("errorifexists").parquet(f"{out}/samples")
    found.rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/samples")


def exceedance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per site, parameter and year, and how many of them lie above the regulatory limit."""
    return compliance.exceedance_counts(tables.water_samples(spark, folder), tables.parameter_limits(spark, folder))


# Exports --------------------------------------------------------------------------

def export_summary_csv(spark: SparkSession, folder: str, out_dir: str | None = None, **kw) -> DataFrame:
    out = out_dir or fresh_dir(spark, "export_summary")
    return exports.export_summary_csv(tables.water_samples(spark, folder), out, **kw)


def export_monthly_csv(spark: SparkSession, folder: str, out_dir: str | None = None, **kw) -> DataFrame:
    out = out_dir or fresh_dir(spark, "export_monthly")
    return exports.export_monthly_csv(tables.water_samples(spark, folder), out, **kw)


def export_annual_csv(spark: SparkSession, folder: str, out_dir: str | None = None, **kw) -> DataFrame:
    out = out_dir or fresh_dir(spark, "export_annual")
    return exports.export_annual_csv(tables.water_samples(spark, folder), out, **kw)


def export_filtered_rows(spark: SparkSession, folder: str, out_dir: str | None = None, **kw) -> DataFrame:
    out = out_dir or fresh_dir(spark, "export_rows")
    return exports.export_filtered_rows(tables.water_samples(spark, folder), out, **kw)


def export_bundle(spark: SparkSession, folder: str, out_dir: str | None = None, **kw) -> DataFrame:
    out = out_dir or f"{fresh_dir(spark, 'export_bundle')}/bundle"
    return exports.export_bundle(spark, tables.water_samples(spark, folder), out, **kw)


def dashboard_refresh(spark: SparkSession, folder: str, out_dir: str | None = None, **kw) -> DataFrame:
    """Write the headline figures, time-series points and summary table; return the summary."""
    out = out_dir or fresh_dir(spark, "dashboard")
    samples = tables.water_samples(spark, folder)
    describe.dashboard_overview(samples, **kw).write.mode("errorifexists").parquet(f"{out}/overview")
    describe.time_series_points(samples, **kw).write.mode("errorifexists").parquet(f"{out}/points")
    describe.summary_stats(samples, **kw).write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


# Components and clusters --------------------------------------------------------

def pca_scores(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return cluster.pca_scores(tables.water_samples(spark, folder), **kw)


def pca_explained_variance(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return cluster.pca_explained_variance(tables.water_samples(spark, folder), **kw)


def kmeans_clusters(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return cluster.kmeans_clusters(tables.water_samples(spark, folder), **kw)


def ward_linkage(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return ward.ward_linkage(tables.water_samples(spark, folder), **kw)


def forecast_monthly(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    from riverlens.operators import forecast

    return forecast.forecast_monthly(_samples(spark, folder, sites), **kw)


# Streaming ------------------------------------------------------------------------

def stream_ingest_sample_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the delivery lines through the continuous ingest and return its typed rows."""
    from riverlens.streaming import ingest

    out = out_dir or fresh_dir(spark, "stream_ingest")
    source = tables.stream_path(folder, tables.SAMPLE_FILES)
    ingest.run(spark, source, tables.parameter_catalog(spark, folder), f"{out}/tables", f"{out}/checkpoint")
    return ingest.typed_table(spark, f"{out}/tables")


def stream_site_month_means(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the sample history through the continuous monthly means and return the result."""
    from riverlens.streaming import monthly

    out = out_dir or fresh_dir(spark, "stream_monthly")
    monthly.run(spark, tables.stream_path(folder, tables.WATER_SAMPLES), f"{out}/tables", f"{out}/checkpoint")
    return exports.publish_version(spark, monthly.current_means(spark, f"{out}/tables"), f"{out}/means")


def stream_limit_alerts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream the delivery lines and return one alert per measurement above its regulatory limit."""
    from riverlens.streaming import alerts

    out = out_dir or fresh_dir(spark, "stream_alerts")
    catalog, limits = tables.parameter_catalog(spark, folder), tables.parameter_limits(spark, folder)
    alerts.run(spark, tables.stream_path(folder, tables.SAMPLE_FILES), catalog, limits, f"{out}/tables", f"{out}/checkpoint")
    return alerts.alert_table(spark, f"{out}/tables")


def tree_shap_values(spark: SparkSession, folder: str, model: str = "boosted_trees", **kw) -> DataFrame:
    """Shapley attributions of every training row for a tree ensemble fitted on the earlier rows."""
    from riverlens.operators import explain

    split, ins, tgt = _tree_split(spark, folder, **kw)
    split = materialize(split)
    fit_rows = split.filter(~F.col("is_test"))
    if model == "boosted_trees":
        fitted = learn.fit_boosted_trees(fit_rows, ins, tgt)
    elif model == "random_forest":
        fitted = learn.fit_random_forest(fit_rows, ins, tgt)
    else:
        raise ValueError("model must be 'boosted_trees' or 'random_forest'")
    return explain.tree_shap(split, fit_rows, fitted, ins, model)


def model_explanation_run(
    spark: SparkSession, folder: str, out_dir: str | None = None, sites: Iterable[int] | None = None, **kw
) -> DataFrame:
    """Fit, test and explain the linear, forest and boosted models in one run; returns the importance of each input.

    Written below ``out_dir``: the fitted models (``models/<name>``), their
    held-out ``metrics``, and for every fit row its ``attributions`` and its
    ``decision_paths``, which end at the prediction.
    """
    from riverlens.operators import explain

    out = out_dir or fresh_dir(spark, "model_explanation")
    linear = learn.LinearWorkflow(_samples(spark, folder, sites), **kw)
    ins, tgt = linear.inputs, linear.target
    linear.coefficients().write.parquet(f"{out}/models/linear")
    metrics = learn.regression_metrics(linear.predictions(), "linear")
    shap = linear.shap().select(F.lit("linear").alias("model"), "*")
    fit_rows = materialize(linear.fit_rows)  # read in every round of the trees
    for name, fit in (("random_forest", learn.fit_random_forest), ("boosted_trees", learn.fit_boosted_trees)):
        model = fit(fit_rows, ins, tgt)
        model.write().save(f"{out}/models/{name}")
        metrics = metrics.union(learn.regression_metrics(learn.tree_predictions(model, linear.test_rows, ins, tgt), name))
        shap = shap.union(explain.tree_shap(fit_rows, fit_rows, model, ins, name, f"{out}/models/{name}"))
    metrics.write.parquet(f"{out}/metrics")
    shap.write.parquet(f"{out}/attributions")
    shap = spark.read.parquet(f"{out}/attributions")
    learn.shap_decision_path(shap, ["model"]).write.parquet(f"{out}/decision_paths")
    return learn.shap_importance(shap, ["model"])


def site_analysis_bundle(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    sites: Iterable[int] | None = None,
    parameters: Iterable[str] | None = None,
) -> DataFrame:
    """Write every per-series analysis of the chosen sites as a table and return the manifest."""
    from riverlens.plans import bundle

    return bundle.site_analysis_bundle(_samples(spark, folder, sites), out_dir or fresh_dir(spark, "site_analysis"), parameters)


# Regional views -------------------------------------------------------------------

def basin_summary(spark: SparkSession, folder: str, **kw) -> DataFrame:
    from riverlens.operators import regional

    return regional.basin_summary(tables.water_samples(spark, folder), tables.monitoring_sites(spark, folder), **kw)


def site_trend_map(spark: SparkSession, folder: str, sites: Iterable[int] | None = None, **kw) -> DataFrame:
    from riverlens.operators import regional

    trends = inference.mann_kendall_trend(_samples(spark, folder, sites), **kw)
    return regional.site_trend_map(trends, tables.monitoring_sites(spark, folder))
