"""The profiling pipeline and a detector that scores later rows.

``fit_profile`` runs the whole chain on a keyed numeric table:

    fences and medians -> repair outliers -> fill nulls with the median
    -> PCA with the variance cut-off -> weighted distinct score vectors
    -> repeatable k-means for every candidate k -> silhouette per k
    -> best k -> profile of the dense clusters

Each arrow is a distributed pass; the driver only sees fitted statistics,
k centres and one score per k.  The returned ``ProfileModel`` keeps every
statistic needed to score new rows (the outlier statistics, centring
means, kept components and the profile itself), and can be saved as
small tables and loaded back.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typica.config import ProfileSettings
from typica.functions.vectors import array_of, nearest
from typica.operators.kernels import reason_kernel
from typica.operators.kmeans import Clustering, label_points, repeatable_kmeans, weighted_points
from typica.operators.outliers import FeatureStats, Fences, fit_fences
from typica.operators.pca import PcaFit, fit_pca
from typica.operators.profile import PROFILE_SCHEMA, profile_from_clustering
from typica.operators.silhouette import estimated_euclidean_silhouettes, euclidean_silhouettes, squared_silhouettes
from typica.session import scratch, write_table


@dataclass
class ProfileModel:
    keys: list
    features: list
    fences: Fences
    pca: PcaFit
    clustering: Clustering | None
    sweep: list = field(default_factory=list)     # (k, silhouette, n_clusters)
    profile_rows: list = field(default_factory=list)
    settings: ProfileSettings = field(default_factory=ProfileSettings)

    @property
    def chosen_k(self) -> int:
        """The number of clusters that the sweep settled on."""
        return best_k(self.sweep)[0]

    def profile_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.profile_rows, PROFILE_SCHEMA)

    def sweep_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.sweep, "k int, silhouette double, n_clusters int")

    # scoring -----------------------------------------------------------
    def vectors(self, df: DataFrame, repair: bool) -> DataFrame:
        """Key columns plus ``features``: filled (and optionally repaired) values."""
        if repair:
            filled = self.fences.repair_and_fill(df, self.keys, self.settings.on_missing)
        else:
            filled = self.fences.fill_missing(df, self.keys, self.settings.on_missing)
        return filled.select(*self.keys, array_of(self.features).alias("features"))

    def scores(self, df: DataFrame, repair: bool = True) -> DataFrame:
        return self.pca.transform(self.vectors(df, repair), "features", "scores", keep=self.keys)

    def assignments(self, df: DataFrame) -> DataFrame:
        """Every training row with its cluster, distance and whether the cluster is dense."""
        near = self.clustering.nearest("scores")
        dist = F.sqrt(near.getField("d")) if self.settings.metric == "euclidean" else near.getField("d")
        dense_ids = [r[0] for r in self.profile_rows]
        cluster = near.getField("c")
        dense = cluster.isin(dense_ids) if dense_ids else F.lit(False)
        return (self.scores(df).select(*self.keys, cluster.alias("cluster"), dist.alias("dist"),
                                       dense.alias("dense")))

    def score(self, df: DataFrame) -> DataFrame:
        """Later rows: nulls to the saved median, no repair, nearest dense centre.

        ``dist`` is in the profile's metric (squared or plain Euclidean) and
        ``unusual`` is true when it exceeds that cluster's threshold.
        """
        spark = df.sparkSession
        schema = ", ".join([f"{k} {df.schema[k].dataType.simpleString()}" for k in self.keys]
                           + ["cluster int", "dist double", "threshold double", "unusual boolean"])
        rows = sorted(self.profile_rows, key=lambda r: r[0])
        if not rows:
            return spark.createDataFrame([], schema)
        ids = F.array(*[F.lit(int(r[0])) for r in rows])
        thresholds = F.array(*[F.lit(float(r[6])) for r in rows])
        near = nearest("scores", [r[5] for r in rows])
        idx = near.getField("c")
        dist = near.getField("d") if self.settings.metric == "squared" else F.sqrt(near.getField("d"))
        out = self.scores(df, repair=False).select(
            *self.keys, F.get(ids, idx).alias("cluster"), dist.alias("dist"),
            F.get(thresholds, idx).alias("threshold"))
        return out.withColumn("unusual", F.col("dist") > F.col("threshold"))

    def reasons(self, df: DataFrame) -> DataFrame:
        """Of every unusual row, the one feature whose usual value would bring it closest to normal.

        Putting a feature back to its median moves the row's scores along that feature's loadings,
        so the row isn't projected again.  ``dist_without`` is the distance then left to the nearest
        dense centre and ``normal_without`` says whether it is within that centre's threshold.
        """
        keys = df.select(F.struct(*self.keys).alias("keys")).schema["keys"].dataType.simpleString()
        schema = f"keys {keys}, dist double, threshold double, at int, value double, dist_without double, normal_without boolean"
        rows, medians = sorted(self.profile_rows, key=lambda r: r[0]), [self.fences.by_feature()[f].median for f in self.features]
        stored = df.select(*self.keys, *self.features, array_of(self.features).alias("_stored"))
        vectors = self.fences.fill_missing(stored, [F.struct(*self.keys).alias("keys"), "_stored"], self.settings.on_missing)
        scored = vectors.select("keys", F.col("_stored").alias("stored"), array_of(self.features).alias("filled")) \
            .withColumn("scores", self.pca.scores_column("filled"))
        kernel = reason_kernel([r[5] for r in rows], [r[6] for r in rows], medians, self.pca.kept, self.settings.metric == "squared")
        found = scored.mapInArrow(kernel, schema) if rows else df.sparkSession.createDataFrame([], schema)
        return found.select(
            "keys.*", "dist", "threshold", F.get(F.lit(self.features), F.col("at")).alias("feature"), "value",
            F.get(F.lit(medians), F.col("at")).alias("median"), "dist_without", "normal_without")

    # persistence -------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        self.fences.frame(spark).write.mode("overwrite").parquet(f"{path}/repair_stats")
        self.pca.components_frame(spark).write.mode("overwrite").parquet(f"{path}/components")
        self.profile_frame(spark).write.mode("overwrite").parquet(f"{path}/profile")
        meta = [(list(self.keys), list(self.features), json.dumps(asdict(self.settings)),
                 float(self.pca.variance), int(self.pca.n_rows))]
        spark.createDataFrame(meta, "keys array<string>, features array<string>, settings string, variance double, n_rows bigint") \
            .write.mode("overwrite").parquet(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ProfileModel":
        meta = spark.read.parquet(f"{path}/meta").first()
        keys, features = list(meta["keys"]), list(meta["features"])
        stats = {r["feature"]: FeatureStats(*[r[c] for c in
                 ("feature", "n", "q1", "median", "q3", "iqr", "lower", "upper")])
                 for r in spark.read.parquet(f"{path}/repair_stats").collect()}
        fences = Fences(tuple(features), tuple(stats[f] for f in features))
        comps = sorted(spark.read.parquet(f"{path}/components").collect(), key=lambda r: r["component"])
        mean = tuple(comps[0]["center"]) if comps else tuple()
        pca = PcaFit(mean, tuple(tuple(r["loadings"]) for r in comps),
                     tuple(r["variance_ratio"] for r in comps), meta["variance"], meta["n_rows"],
                     kept_count=len(comps))
        profile_rows = [tuple(r) for r in spark.read.parquet(f"{path}/profile").collect()]
        settings = json.loads(meta["settings"])
        settings = ProfileSettings(**settings | {"ks": tuple(settings["ks"])})
        return ProfileModel(keys, features, fences, pca, None, [], profile_rows, settings)


def materialise(df: DataFrame, keys, features, path: str) -> DataFrame:
    """Write the pipeline input (keys, features as doubles) once and read it from there.

    Fitting reads its input several times (quartiles, PCA, scores); an
    input derived by shuffles, such as counted events, is computed once
    instead of once per pass, and the lineage is cut for what follows.
    """
    cols = [F.col(k) for k in keys] + [F.col(f).cast("double").alias(f) for f in features]
    return write_table(df.select(*cols), path)


def prepare_scores(df: DataFrame, keys, features, settings: ProfileSettings):
    """Fit fences and PCA; return them with the scored rows (keys, scores)."""
    fences = fit_fences(df, features, settings.iqr_factor)
    repaired = fences.repair_and_fill(df, keys, settings.on_missing)
    vec = repaired.select(*keys, array_of(features).alias("features"))
    pca = fit_pca(vec, "features", settings.variance)
    return fences, pca, pca.transform(vec, "features", "scores", keep=keys)


def sweep(points: DataFrame, ks, settings: ProfileSettings) -> tuple[list, dict]:
    """Repeatable k-means and silhouette for every usable k in ``ks``."""
    clusterings = repeatable_kmeans(points, ks, settings.max_iter, strict=False)
    if not clusterings:
        return [], {}
    order = sorted(clusterings)
    labelled = label_points(points, [clusterings[k] for k in order]).persist()
    try:
        if settings.metric == "squared":
            scores = squared_silhouettes(labelled)
        elif settings.estimate_silhouette:
            scores = estimated_euclidean_silhouettes(labelled)
        else:
            scores = euclidean_silhouettes(labelled, labelled)
    finally:
        labelled.unpersist()
    rows = [(k, scores[t][0], scores[t][1]) for t, k in enumerate(order)]
    return rows, clusterings


class NoClustering(ValueError):
    """No candidate k tells the points apart."""


def best_k(rows) -> tuple[int, float]:
    """Highest silhouette strictly above 0; a tie keeps the smaller k."""
    ok = [(k, s) for k, s, *_ in rows if s is not None and s > 0]
    if not ok:
        raise NoClustering("no candidate k has a positive silhouette; the data has no usable clustering")
    return min(ok, key=lambda ks: (-ks[1], ks[0]))


def profile_points(points: DataFrame, settings: ProfileSettings, k: int | None = None) -> tuple[Clustering, list, list]:
    """Cluster weighted points, with the best candidate k unless ``k`` is given; also the sweep's and the profile's rows."""
    if k is not None:
        rows, clustering = [], repeatable_kmeans(points, [k], settings.max_iter, strict=True)[k]
    else:
        rows, clusterings = sweep(points, settings.ks, settings)
        clustering = clusterings[best_k(rows)[0]]
    prof = profile_from_clustering(points, clustering, settings.metric, settings.min_density, settings.alpha)
    return clustering, rows, sorted((tuple(r) for r in prof.collect()), key=lambda r: r[0])


def fit_profile(df: DataFrame, keys, features, settings: ProfileSettings, k: int | None = None) -> ProfileModel:
    """Fit the whole profile; ``k`` fixes the number of clusters instead of sweeping.

    Intermediate tables live in a scratch folder that is removed once the
    model-sized results are on the driver.
    """
    keys, features = list(keys), list(features)
    spark = df.sparkSession
    with scratch(spark, "profile-fit") as tmp:
        data = materialise(df, keys, features, f"{tmp}/input")
        fences, pca, scores = prepare_scores(data, keys, features, settings)
        points = weighted_points(scores, "scores", f"{tmp}/points")
        clustering, rows, profile_rows = profile_points(points, settings, k)
    return ProfileModel(keys, features, fences, pca, clustering, rows, profile_rows, settings)
