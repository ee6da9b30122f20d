"""Fighter styles: standardise, project, cluster, and describe the clusters.

Fitting follows one rule: the data stay distributed and only model-sized
results reach the driver.  Means and deviations come from one aggregate;
the 14 x 14 covariance matrix from one aggregate of pairwise ``covar_pop``;
its eigen-decomposition (14 x 14) runs on the driver with NumPy.  k-means
starts from MLlib's k-means|| seeding and then runs Lloyd iterations as Spark
jobs (assign by expression, average by ``groupBy``) until the assignment no
longer changes, so every fighter ends in the cluster of its nearest centroid
and every centroid is the mean of its members.  Scoring uses the fitted
numbers as literals inside native expressions, so it needs no Python worker.

The fitted parameters are saved as a small Parquet table so that new
fighters can be scored later without refitting.
"""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cagestat.functions.quantiles import exact_quantiles
from cagestat.operators.features import FEATURE_COLUMNS, MODEL_FEATURES
from cagestat.session import shared_dir

N_COMPONENTS = 10
N_STYLES = 10
SEED = 13


@dataclass
class StyleModel:
    """Fitted scaler, principal axes and centroids."""

    features: list[str]
    means: list[float]
    scales: list[float]
    eigenvalues: list[float]
    axes: list[list[float]]          # one unit vector per component, by descending eigenvalue
    centroids: list[list[float]] = field(default_factory=list)  # per cluster, in PC space

    @property
    def n_components(self) -> int:
        return len(self.centroids[0]) if self.centroids else N_COMPONENTS


# --- standardisation -------------------------------------------------------------


def fit_scaler(features: DataFrame, cols: list[str] | None = None) -> tuple[list[float], list[float]]:
    """Column means and population deviations (1.0 for a constant column)."""
    cols = cols or MODEL_FEATURES
    row = features.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                       *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
    scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
    return means, scales


def standardize(features: DataFrame, means: list[float], scales: list[float],
                cols: list[str] | None = None) -> DataFrame:
    """Centre each column on its mean and divide by its deviation."""
    cols = cols or MODEL_FEATURES
    return features.select("fighter_id", *[
        ((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, m, s in zip(cols, means, scales)])


# --- principal components ----------------------------------------------------------


def covariance_matrix(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Population covariance of ``cols`` from one distributed aggregate."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    c = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        c[i, j] = c[j, i] = float(row[f"c{i}_{j}"] or 0.0)
    return c


def fit_pca(standardized: DataFrame, cols: list[str] | None = None) -> tuple[list[float], list[list[float]]]:
    """Eigenvalues (descending) and unit axes, each signed so its largest loading is positive."""
    cols = cols or MODEL_FEATURES
    values, vectors = np.linalg.eigh(covariance_matrix(standardized, cols))
    order = np.argsort(values)[::-1]
    axes = []
    for k in order:
        v = vectors[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append([float(x) for x in v])
    return [max(float(values[k]), 0.0) for k in order], axes


def project(standardized: DataFrame, axes: list[list[float]], n: int = N_COMPONENTS,
            cols: list[str] | None = None) -> DataFrame:
    """Coordinates ``pc1..pcn``: dot products with the first ``n`` axes."""
    cols = cols or MODEL_FEATURES
    pcs = []
    for k in range(n):
        dot = sum((F.col(c) * F.lit(w) for c, w in zip(cols, axes[k])), F.lit(0.0))
        pcs.append(dot.alias(f"pc{k + 1}"))
    return standardized.select("fighter_id", *pcs)


def explained_variance(eigenvalues: list[float]) -> list[tuple[int, float, float]]:
    total = sum(eigenvalues)
    out, run = [], 0.0
    for i, v in enumerate(eigenvalues):
        share = v / total if total > 0 else 0.0
        run += share
        out.append((i + 1, share, run))
    return out


# --- k-means -------------------------------------------------------------------------


def _pc_cols(n: int) -> list[str]:
    return [f"pc{k + 1}" for k in range(n)]


def squared_distances(centroids: list[list[float]], cols: list[str]) -> Column:
    """Array of squared Euclidean distances to each centroid."""
    return F.array(*[sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, cen)), F.lit(0.0))
                     for cen in centroids])


def nearest(centroids: list[list[float]], cols: list[str]) -> Column:
    """Index of the nearest centroid; ties go to the smaller index."""
    d = squared_distances(centroids, cols)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _lloyd(points: DataFrame, centroids: list[list[float]], cols: list[str]) -> list[list[float]]:
    """Lloyd iterations from ``centroids`` until no point changes its cluster.

    An emptied cluster is re-seeded with the point farthest from its nearest
    centroid.  Only the k centroids travel between the driver and the job.
    """
    k, before = len(centroids), None
    while True:
        assigned = points.select(*cols, nearest(centroids, cols).alias("cluster"))
        rows = assigned.groupBy("cluster").agg(
            F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("_members"), *[F.avg(c).alias(c) for c in cols]).collect()
        new = [list(c) for c in centroids]
        for r in rows:
            new[r["cluster"]] = [float(r[c]) for c in cols]
        empty = sorted(set(range(k)) - {r["cluster"] for r in rows})
        if empty:
            far = (assigned.select(*cols, F.array_min(squared_distances(new, cols)).alias("_d"))
                   .orderBy(F.desc("_d"), *cols).limit(len(empty)).collect())
            for idx, r in zip(empty, far):
                new[idx] = [float(r[c]) for c in cols]
        centroids = new
        members = {r["cluster"]: r["_members"] for r in rows}
        if members == before and not empty:
            return centroids
        before = members


def fit_kmeans(projected: DataFrame, k: int = N_STYLES, seed: int = SEED,
               n: int = N_COMPONENTS) -> list[list[float]]:
    """Centroids of a converged k-means, numbered by ascending first coordinate."""
    cols = _pc_cols(n)
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(projected)
    distinct = projected.select(*cols).distinct().count()
    if distinct < k:
        raise ValueError(f"{k} clusters need as many different fighters; there are {distinct}")
    init = KMeans(k=k, seed=seed, maxIter=50, tol=0.0).fit(vec)
    centroids = [[float(x) for x in c] for c in init.clusterCenters()]
    centroids = _lloyd(projected.select(*cols), centroids, cols)
    return sorted(centroids, key=lambda c: (c[0], c))


def assign(projected: DataFrame, centroids: list[list[float]]) -> DataFrame:
    cols = _pc_cols(len(centroids[0]))
    return projected.select("fighter_id", nearest(centroids, cols).alias("cluster"))


def membership(projected: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Soft membership: ``s_c = 1 - d_c / max(d)``, ``share_c = s_c / sum(s)``."""
    cols = _pc_cols(len(centroids[0]))
    k = len(centroids)
    d = F.transform(squared_distances(centroids, cols), lambda x: F.sqrt(x))
    with_d = projected.select("fighter_id", d.alias("d"))
    s = F.transform("d", lambda x: F.lit(1.0) - F.try_divide(x, F.array_max("d")))
    total = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    shares = with_d.select("fighter_id", s.alias("s"), total.alias("t")).select(
        "fighter_id", F.when(F.col("t") != 0, F.transform("s", lambda x: x / F.col("t"))).alias("sh"))
    top = F.array_max("sh")
    return shares.select(
        "fighter_id", *[F.get("sh", i).alias(f"share_{i}") for i in range(k)],
        top.alias("top_share"),
        F.when(top.isNotNull(), (F.array_position("sh", top) - 1).cast("int")).alias("top_cluster"))


# --- fitting and persistence ------------------------------------------------------------


def fit_style_model(model_features: DataFrame, k: int = N_STYLES, seed: int = SEED,
                    n: int = N_COMPONENTS) -> tuple[StyleModel, DataFrame]:
    """Fit scaler, axes and centroids; return the model and the checkpointed projection."""
    means, scales = fit_scaler(model_features)
    std = standardize(model_features, means, scales)
    eigenvalues, axes = fit_pca(std)
    projected = project(std, axes, n)
    shared_dir(projected.sparkSession)
    projected = projected.checkpoint(eager=True)
    centroids = fit_kmeans(projected, k, seed, n)
    model = StyleModel(list(MODEL_FEATURES), means, scales, eigenvalues, axes, centroids)
    return model, projected


def save_model(spark: SparkSession, model: StyleModel, path: str) -> None:
    """Write the fitted numbers as one small Parquet table."""
    rows = [("mean", i, [v]) for i, v in enumerate(model.means)]
    rows += [("scale", i, [v]) for i, v in enumerate(model.scales)]
    rows += [("eigenvalue", i, [v]) for i, v in enumerate(model.eigenvalues)]
    rows += [("axis", i, v) for i, v in enumerate(model.axes)]
    rows += [("centroid", i, v) for i, v in enumerate(model.centroids)]
    rows += [("feature", i, [float(i)]) for i, _ in enumerate(model.features)]
    df = spark.createDataFrame(rows, "part string, idx int, v array<double>")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "style_model"))


def load_model(spark: SparkSession, path: str) -> StyleModel:
    rows = spark.read.parquet(os.path.join(path, "style_model")).collect()
    parts: dict[str, dict[int, list[float]]] = {}
    for r in rows:
        parts.setdefault(r["part"], {})[r["idx"]] = list(r["v"])

    def ordered(name: str) -> list[list[float]]:
        return [parts[name][i] for i in sorted(parts.get(name, {}))]

    return StyleModel(list(MODEL_FEATURES), [v[0] for v in ordered("mean")],
                      [v[0] for v in ordered("scale")], [v[0] for v in ordered("eigenvalue")],
                      ordered("axis"), ordered("centroid"))


def score(model: StyleModel, model_features: DataFrame) -> DataFrame:
    """Membership shares of any fighters under a fitted model (no refitting)."""
    std = standardize(model_features, model.means, model.scales)
    return membership(project(std, model.axes, model.n_components), model.centroids)


# --- descriptions of the clusters ---------------------------------------------------------


def _finite(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _long(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Unpivot ``cols`` into (feature, value) rows, values made finite or NULL."""
    return df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), _finite(F.col(c)).alias("value")) for c in cols])).alias("x")) \
        .select(*keys, "x.feature", "x.value")


def cluster_profiles(features: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster and feature: mean of finite values, and the cluster's size."""
    joined = features.join(clusters, "fighter_id")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_fighters"))
    means = _long(joined, ["cluster"], FEATURE_COLUMNS).groupBy("cluster", "feature").agg(
        F.avg("value").alias("mean_value"))
    return means.join(sizes, "cluster").select("cluster", "feature", "mean_value", "n_fighters")


def box_stats(long: DataFrame, keys: list[str]) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR, and counts per group."""
    values = long.where(F.col("value").isNotNull())
    q = exact_quantiles(values, keys, [0.25, 0.5, 0.75])
    q = q.select(*keys, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3"), "n")
    iqr = F.col("q3") - F.col("q1")
    w = values.join(q, keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * iqr, F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * iqr, F.col("value"))).alias("whisker_high"))
    return q.join(w, keys).select(*keys, "q1", "median", "q3", "whisker_low", "whisker_high", "n")


def cluster_distributions(model_features: DataFrame, clusters: DataFrame) -> DataFrame:
    long = _long(model_features.join(clusters, "fighter_id"), ["cluster"], MODEL_FEATURES)
    return box_stats(long, ["cluster", "feature"])


def one_vs_rest_distributions(model_features: DataFrame, clusters: DataFrame,
                              k: int = N_STYLES) -> DataFrame:
    """Box statistics of each cluster ('IN') against all other clustered fighters ('REST')."""
    joined = model_features.join(clusters, "fighter_id")
    sides = joined.select("*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("target")) \
        .select(F.col("target").alias("cluster_c"),
                F.when(F.col("cluster") == F.col("target"), F.lit("IN")).otherwise(F.lit("REST")).alias("side"),
                *MODEL_FEATURES)
    long = _long(sides, ["cluster_c", "side"], MODEL_FEATURES)
    stats = box_stats(long, ["cluster_c", "side", "feature"])
    return stats.select(F.col("cluster_c").alias("cluster"), "side", "feature", "q1", "median", "q3",
                        "whisker_low", "whisker_high", "n")


def membership_summary(shares: DataFrame, k: int = N_STYLES) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each style's share."""
    long = shares.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("cluster"), F.col(f"share_{i}").alias("v")) for i in range(k)])).alias("x")) \
        .select("x.cluster", "x.v").where(F.col("v").isNotNull())
    agg = long.groupBy("cluster").agg(
        F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    agg = agg.join(exact_quantiles(long.withColumnRenamed("v", "value"), ["cluster"], [0.25, 0.5, 0.75]), "cluster")
    return agg.select("cluster", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"),
                      "max")


def membership_histogram(shares: DataFrame, bins: int = 25) -> DataFrame:
    """Equal-width histogram of the top share, all bins listed.

    The two bounds are one aggregate row; they reach the driver and return
    as literals, so binning is a plain projection and a grouped count.
    """
    spark = shares.sparkSession
    x = shares.select(F.col("top_share").alias("x")).where(F.col("x").isNotNull())
    b = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo = float(b["lo"]) if b["lo"] is not None else 0.0
    hi = float(b["hi"]) if b["hi"] is not None else 0.0
    width = (hi - lo) / bins
    if width == 0:
        binned = x.select(F.lit(1).alias("bin"))
    else:
        binned = x.select(F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1,
                                  F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    lower = F.lit(lo) + (F.col("bin") - 1) * F.lit(width)
    return grid.join(counts, "bin", "left").select(
        "bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def cluster_exemplars(projected: DataFrame, centroids: list[list[float]], fighters: DataFrame,
                      top: int = 10) -> DataFrame:
    """The ``top`` fighters nearest each centroid, drawn from all projected fighters.

    The ``row_number() <= top`` filter lets Spark keep only the best rows of
    each cluster in every task before the shuffle (window group limit).
    """
    cols = _pc_cols(len(centroids[0]))
    d = F.transform(squared_distances(centroids, cols), lambda x: F.sqrt(x))
    per = projected.select("fighter_id", F.posexplode(d).alias("cluster", "distance"))
    w = Window.partitionBy("cluster").orderBy("distance", "fighter_id")
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = fighters.select("fighter_id", F.concat_ws(" ", "first_name", "last_name").alias("name"))
    return ranked.join(names, "fighter_id", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "rank", "fighter_id", "name", "distance")


def membership_report(shares: DataFrame, fighters: DataFrame, style_names: list[str] | None = None,
                      k: int = N_STYLES) -> DataFrame:
    """One row per clustered fighter with names and one share column per style."""
    names = style_names or [f"share_{i}" for i in range(k)]
    return shares.join(fighters.select("fighter_id", "first_name", "last_name"), "fighter_id", "left") \
        .select("fighter_id", "first_name", "last_name",
                *[F.col(f"share_{i}").alias(names[i]) for i in range(k)])


def label_matchups(fights: DataFrame, clusters: DataFrame) -> DataFrame:
    """Winner and loser styles of decided fights between two clustered fighters."""
    f = fights.select("fight_id", "fighter_1_id", "fighter_2_id", "winner_id", "method").distinct()
    decided = f.where((F.col("winner_id") == F.col("fighter_1_id")) | (F.col("winner_id") == F.col("fighter_2_id")))
    loser = F.when(F.col("winner_id") == F.col("fighter_1_id"), F.col("fighter_2_id")).otherwise(F.col("fighter_1_id"))
    m = decided.select("fight_id", "winner_id", loser.alias("loser_id"), "method")
    w = clusters.select(F.col("fighter_id").alias("winner_id"), F.col("cluster").alias("winner_cluster"))
    lo = clusters.select(F.col("fighter_id").alias("loser_id"), F.col("cluster").alias("loser_cluster"))
    return m.join(w, "winner_id").join(lo, "loser_id").select(
        "fight_id", "winner_id", "loser_id", "winner_cluster", "loser_cluster", "method")


def style_matchup_matrix(matchups: DataFrame) -> DataFrame:
    """Wins, meetings and win share for each ordered pair of clusters.

    Each matchup is emitted in both orientations, so one grouped aggregate
    counts ``wins(a, b)`` and ``wins(b, a)`` together.
    """
    both = matchups.select(F.explode(F.array(
        F.struct(F.col("winner_cluster").alias("a"), F.col("loser_cluster").alias("b"), F.lit(1).alias("win")),
        F.struct(F.col("loser_cluster").alias("a"), F.col("winner_cluster").alias("b"), F.lit(0).alias("win")))).alias("x"))
    agg = both.groupBy(F.col("x.a").alias("cluster_a"), F.col("x.b").alias("cluster_b")).agg(
        F.sum("x.win").cast("bigint").alias("wins"), F.count(F.lit(1)).alias("meetings"))
    return agg.select("cluster_a", "cluster_b", "wins", "meetings",
                      (F.col("wins") / F.col("meetings")).alias("win_share"))


def variance_inflation(model_features: DataFrame, cols: list[str] | None = None) -> list[tuple[str, float | None]]:
    """VIF of each feature regressed on the others with an intercept (least squares).

    Only the covariance matrix reaches the driver; each regression is solved
    on it, so exact collinearity gives R^2 = 1 and an infinite VIF.
    """
    cols = cols or MODEL_FEATURES
    c = covariance_matrix(model_features, cols)
    out = []
    for j, name in enumerate(cols):
        if c[j, j] <= 0:
            out.append((name, None))
            continue
        others = [i for i in range(len(cols)) if i != j]
        a = c[np.ix_(others, others)]
        b = c[others, j]
        beta, *_ = np.linalg.lstsq(a, b, rcond=None)
        r2 = float(b @ beta) / float(c[j, j])
        out.append((name, math.inf if r2 >= 1 - 1e-12 else float(1.0 / (1.0 - r2))))
    return out


def kmeans_sweep(standardized: DataFrame, ks: range = range(2, 30), seed: int = SEED,
                 cols: list[str] | None = None, parallel_fits: int = 4) -> list[tuple[int, float | None, float | None]]:
    """Inertia and silhouette (squared Euclidean, MLlib's evaluator) for each k.

    Both are None where k isn't below the number of different points.
    """
    cols = cols or MODEL_FEATURES
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(standardized).select("features")
    shared_dir(standardized.sparkSession)
    vec = vec.checkpoint(eager=True)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                    distanceMeasure="squaredEuclidean")
    n_points = vec.distinct().count()

    def fit(k: int) -> tuple[int, float | None, float | None]:
        if k >= n_points:
            return k, None, None
        model = KMeans(k=k, seed=seed, maxIter=100).fit(vec)
        return k, float(model.summary.trainingCost), float(evaluator.evaluate(model.transform(vec)))

    # The fits are independent Spark jobs; submitting a few at once keeps the
    # cluster busy while each fit waits on its small iterations.
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        return list(pool.map(fit, ks))
