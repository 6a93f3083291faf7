"""Principal components and k-means.

PCA reduces the standardized complete samples to one k x k covariance row in a
single aggregate; the eigen-decomposition of that small matrix happens on the
driver and the scores are column expressions. K-means uses MLlib's k-means||
initialisation and Lloyd iterations, then keeps iterating in Spark until no
sample changes cluster, so every sample ends nearest to its own cluster mean.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.functions.columns import INDEX_PARAMETERS
from riverlens.operators.quality import standardize
from riverlens.operators.samples import check_parameters, complete_rows, named, prepare
from riverlens.session import materialize


def _standardized(samples: DataFrame, sites, params: Sequence[str], need_name: bool) -> DataFrame:
    rows = complete_rows(prepare(samples, sites, params), params)
    if need_name:
        rows = named(rows)
    return standardize(rows.select("sample_id", "site_name", *params), params)


def _components(z: DataFrame, params: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, eigenvalues descending, eigenvectors as columns) of the covariance of z."""
    k = len(params)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(params[i], params[j]).alias(f"c{i}_{j}"))
    row = z.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        return 0, np.zeros(k), np.eye(k)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for c in range(k):
        lead = np.argmax(np.abs(vecs[:, c]))
        if vecs[lead, c] < 0:
            vecs[:, c] = -vecs[:, c]
    return n, vals, vecs


def pca_scores(samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None, min_rows: int = 10) -> DataFrame:
    """First two principal component scores of standardized complete, named samples."""
    params = check_parameters(parameters, default=INDEX_PARAMETERS, minimum=2)
    z = _standardized(samples, sites, params, need_name=True)
    n, _, vecs = _components(z, params)
    if n < min_rows:
        return z.select("sample_id", "site_name", F.lit(None).cast("double").alias("pc1"), F.lit(None).cast("double").alias("pc2")).filter(F.lit(False))

    def score(c: int) -> F.Column:
        acc = F.lit(0.0)
        for i, p in enumerate(params):
            acc = acc + F.lit(float(vecs[i, c])) * F.col(p)
        return acc

    return z.select("sample_id", "site_name", score(0).alias("pc1"), score(1).alias("pc2"))


def pca_explained_variance(
    samples: DataFrame, sites: Iterable[int] | None = None, parameters: Sequence[str] | None = None, min_rows: int = 10
) -> DataFrame:
    """Share of total variance of the first two components."""
    params = check_parameters(parameters, default=INDEX_PARAMETERS, minimum=2)
    z = _standardized(samples, sites, params, need_name=True)
    n, vals, _ = _components(z, params)
    spark = samples.sparkSession
    total = float(vals.sum())
    rows = [] if n < min_rows or total <= 0 else [(i + 1, float(vals[i] / total)) for i in range(2)]
    return spark.createDataFrame(rows, "component int, ratio double")


def _nearest(centres: np.ndarray, params: Sequence[str]) -> F.Column:
    """Index of the nearest centre (first on ties) as a column expression."""
    dists = []
    for c in centres:
        d = F.lit(0.0)
        for i, p in enumerate(params):
            diff = F.col(p) - F.lit(float(c[i]))
            d = d + diff * diff
        dists.append(d)
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.least(best_d, dists[j])
    return best


def kmeans_clusters(
    samples: DataFrame,
    sites: Iterable[int] | None = None,
    parameters: Sequence[str] | None = None,
    k: int = 3,
    seed: int = 0,
    max_rounds: int = 1000,
) -> DataFrame:
    """Cluster standardized complete samples; incomplete samples get a NULL cluster."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    params = check_parameters(parameters, default=INDEX_PARAMETERS, minimum=2)
    chosen = prepare(samples, sites, params)
    z = materialize(standardize(complete_rows(chosen, params).select("sample_id", *params), params))
    n = z.count()
    everyone = chosen.select("sample_id", "site_name")
    if n <= 10:
        return everyone.withColumn("cluster", F.lit(None).cast("int"))
    vec = VectorAssembler(inputCols=list(params), outputCol="features").transform(z)
    model = KMeans(k=k, maxIter=300, tol=0.0, seed=seed, featuresCol="features").fit(vec)
    centres = np.array([c for c in model.clusterCenters()])
    assigned = z.withColumn("cluster", _nearest(centres, params))
    for _ in range(max_rounds):
        means = assigned.groupBy("cluster").agg(*[F.avg(p).alias(p) for p in params]).collect()
        new_centres = centres.copy()
        for r in means:
            new_centres[int(r["cluster"])] = [r[p] for p in params]
        moved = assigned.filter(_nearest(new_centres, params) != F.col("cluster")).limit(1).count()
        centres = new_centres
        assigned = z.withColumn("cluster", _nearest(centres, params))
        if moved == 0:
            break
    else:
        raise RuntimeError(f"samples still changed clusters after {max_rounds} rounds; raise max_rounds")
    labels = assigned.select("sample_id", F.col("cluster").cast("int"))
    return everyone.join(labels, "sample_id", "left")
