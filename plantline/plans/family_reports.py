"""Ready-to-run product-family reports.  Each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.operators import families, ingest
from plantline.plans.plant_reports import _plant, routes_with_signature
from plantline.sources.plant import Plant


def _n(p: Plant) -> int:
    return len(ingest.plant_stations(p))


def density_table(p: Plant) -> DataFrame:
    return p.memo("density", lambda: families.density_families(routes_with_signature(p), _n(p)),
                  shared=True)


def kmeans_table(p: Plant) -> DataFrame:
    return p.memo("kmeans", lambda: families.kmeans_families(routes_with_signature(p), _n(p)),
                  shared=True)


def product_families(p: Plant) -> DataFrame:
    """The family used downstream: k-means fitted on train routes, every product assigned."""
    return kmeans_table(p).select("id", "family")


def kmeans_families(spark: SparkSession, base_dir: str) -> DataFrame:
    return kmeans_table(_plant(spark, base_dir))


def density_families(spark: SparkSession, base_dir: str) -> DataFrame:
    return density_table(_plant(spark, base_dir))


def hierarchical_families(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return families.hierarchical_families(routes_with_signature(p), _n(p))


def assigned_table(p: Plant) -> DataFrame:
    return p.memo("assigned", lambda: families.assign_families(routes_with_signature(p), density_table(p)),
                  shared=True)


def assign_families(spark: SparkSession, base_dir: str) -> DataFrame:
    return assigned_table(_plant(spark, base_dir))


def family_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    return families.family_profiles(assigned_table(p), routes_with_signature(p))


def cluster_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _plant(spark, base_dir)
    rs = routes_with_signature(p).where(F.col("split") == "train").select("id", "signature", "positions")
    km = rs.join(kmeans_table(p).select("id", "family"), "id")
    db = rs.join(density_table(p).select("signature", "family"), "signature")
    hier = rs.join(families.hierarchical_families(routes_with_signature(p), _n(p))
                   .select("signature", "family"), "signature")
    return families.cluster_diagnostics({"kmeans": km, "density": db, "hierarchical": hier})
