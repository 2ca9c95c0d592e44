"""Key and referential rules of the warehouse, counted as violations.

Parquet enforces no keys, so a load that went wrong shows up here. The findings
are counted once per (image, vulnerability, package); both their repeats and the
few distinct ids to look up come from these counts. The one-row results of the
rules are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _duplicates(df: DataFrame, keys: list[str], rule: str, where: Column | None = None) -> DataFrame:
    """Rows beyond the first per non-NULL key."""
    rows = df.where(where) if where is not None else df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    extra = rows.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    return extra.agg(F.coalesce(F.sum("_extra"), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def _orphans(child: DataFrame, parent: DataFrame, key: str, rule: str) -> DataFrame:
    """Child rows whose key matches no parent row (a NULL key matches nothing)."""
    missing = child.select(key).join(parent.select(key), key, "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def _finding_rules(findings: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Repeated findings, and findings whose id is missing from its parent table, by rule."""
    counted = findings.groupBy(*parents).agg(F.count(F.lit(1)).alias("_n"))
    whole = reduce(Column.__and__, [F.col(key).isNotNull() for key in parents])
    # A condition in place of a filter keeps the counts equal to those below, so Spark runs them once.
    repeats = counted.agg(F.coalesce(F.sum(F.when(whole, F.col("_n") - 1)), F.lit(0)).alias("violations")).select(
        F.lit("duplicate_finding").alias("rule"), "violations")

    rules = {key: f"finding_unknown_{key.removesuffix('_id')}" for key in parents}
    ids = F.explode(F.array(*[F.struct(F.lit(rules[key]).alias("rule"), F.col(key).alias("id")) for key in parents]))
    referred = counted.select(ids.alias("_i"), "_n").groupBy("_i.rule", "_i.id").agg(F.sum("_n").alias("_n"))
    stored = reduce(DataFrame.unionByName, [parent.select(F.lit(rules[key]).alias("rule"), F.col(key).alias("id"))
                                            for key, parent in parents.items()])
    missing = referred.join(stored, ["rule", "id"], "left_anti").groupBy("rule").agg(F.sum("_n").alias("_n"))
    spine = findings.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, rules.values()))).alias("rule"))
    return repeats.unionByName(spine.join(missing, "rule", "left").select(
        "rule", F.coalesce("_n", F.lit(0)).alias("violations")))


def warehouse_integrity(images: DataFrame, vulns: DataFrame, packages: DataFrame,
                        findings: DataFrame, scan_metadata: DataFrame) -> DataFrame:
    checks = [
        _duplicates(images, ["image_id"], "duplicate_image_id"),
        _duplicates(images, ["image_name"], "duplicate_image_name"),
        _duplicates(vulns, ["vulnerability_name"], "duplicate_vulnerability_name"),
        _duplicates(packages, ["name", "version"], "duplicate_package"),
        _finding_rules(findings, {"image_id": images, "vulnerability_id": vulns, "package_id": packages}),
        _orphans(scan_metadata, images, "image_id", "summary_unknown_image"),
        images.agg(F.count_if(F.col("is_scanned") & F.col("last_scanned").isNull())
                   .cast("bigint").alias("violations"))
        .select(F.lit("scanned_without_time").alias("rule"), "violations"),
    ]
    return reduce(DataFrame.unionByName, checks)
