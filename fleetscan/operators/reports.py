"""Fleet reports over the star schema: severity mix, coverage, top-k lists,
publisher exposure.

Aggregations run on ids first and attach names afterwards, so the wide
dimension columns never go through the big shuffles. Top-k lists use a full
tie-break (name, then id) so results are deterministic; the rank column is
added after the limit, over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscan.functions import columns as C
from fleetscan.session import checkpoint_root


def _ranked(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` under ``order``, numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k plus one merge of at
    most k rows per partition; the numbering window then sees only those k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def scanned_total(images: DataFrame) -> DataFrame:
    """One row: ``total_scanned_images`` = distinct images with is_scanned true.

    Image ids are unique in the images table, so a conditional row count is
    the distinct count, in one pass without a shuffle.
    """
    return images.agg(F.count_if(F.col("is_scanned") & F.col("image_id").isNotNull())
                      .alias("total_scanned_images"))


def severity_distribution(vulns: DataFrame) -> DataFrame:
    """Vulnerabilities per stored severity, with their share and rank."""
    total = vulns.agg(F.count(F.lit(1)).alias("_total"))
    counts = vulns.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
    out = (counts.crossJoin(F.broadcast(total))
           .select("severity", "count",
                   F.try_divide(F.col("count") * F.lit(100.0), F.col("_total")).alias("percentage"),
                   C.severity_rank("severity").alias("rank")))
    return out.orderBy("rank", F.col("severity").asc_nulls_last())


def severity_levels(vulns: DataFrame) -> DataFrame:
    return vulns.select("severity").distinct()


def scan_coverage(images: DataFrame) -> DataFrame:
    """One pass over images: scanned count, total count, percent scanned."""
    agg = images.agg(F.count_if(F.col("is_scanned")).alias("scanned_images"),
                     F.count(F.lit(1)).alias("total_images"))
    return agg.select("scanned_images", "total_images",
                      F.try_divide(F.col("scanned_images") * F.lit(100.0), F.col("total_images"))
                      .alias("percent_scanned"))


def _summary_sums(scan_metadata: DataFrame) -> DataFrame:
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("total_vulnerabilities", *C.BUCKET_COLUMNS)]
    return scan_metadata.agg(*sums)


def vulnerabilities_per_image(scan_metadata: DataFrame, images: DataFrame) -> DataFrame:
    sums = _summary_sums(scan_metadata).select("total_vulnerabilities")
    scanned = images.agg(F.count_if(F.col("is_scanned")).alias("scanned_images"))
    return (sums.crossJoin(scanned)
            .select("total_vulnerabilities", "scanned_images",
                    F.try_divide(F.col("total_vulnerabilities").cast("double"),
                                 F.col("scanned_images")).alias("per_scanned_image")))


def severity_totals(scan_metadata: DataFrame) -> DataFrame:
    """Six labelled rows: the fleet-wide sum of each severity bucket."""
    sums = _summary_sums(scan_metadata)
    pairs = ", ".join(f"'{b}', {c}" for b, c in zip(C.SEVERITY_BUCKETS, C.BUCKET_COLUMNS))
    return sums.selectExpr(f"stack(6, {pairs}) as (severity, count)")


def fleet_summary(images: DataFrame, scan_metadata: DataFrame) -> DataFrame:
    """The coverage, match total, mean per scanned image and six bucket sums."""
    cov = scan_coverage(images)
    sums = _summary_sums(scan_metadata)
    return (cov.crossJoin(sums)
            .select("scanned_images", "total_images", "percent_scanned", "total_vulnerabilities",
                    F.try_divide(F.col("total_vulnerabilities").cast("double"),
                                 F.col("scanned_images")).alias("per_scanned_image"),
                    *[F.col(c).alias(c.replace("_count", "")) for c in C.BUCKET_COLUMNS]))


def status_breakdown(images: DataFrame) -> DataFrame:
    return images.groupBy("download_status", "is_scanned").agg(
        F.count(F.lit(1)).alias("images"), F.sum("pull_count").alias("pulls"))


def findings_per_image(findings: DataFrame) -> DataFrame:
    """``image_id, findings, distinct_vulnerabilities`` from the fact alone."""
    return findings.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("vulnerability_id").alias("distinct_vulnerabilities"))


def image_exposure(images: DataFrame, findings: DataFrame) -> DataFrame:
    """Every image with its finding and distinct-vulnerability counts (0 if none).

    The fact is reduced to one row per image before it meets the images table.
    """
    per = findings_per_image(findings)
    return (images.select("image_id", "image_name", "publisher", "is_scanned")
            .join(per, "image_id", "left")
            .select("image_id", "image_name", "publisher", "is_scanned",
                    F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
                    F.coalesce("distinct_vulnerabilities", F.lit(0)).cast("bigint")
                    .alias("distinct_vulnerabilities")))


def finding_star_join(findings: DataFrame, vulns: DataFrame, images: DataFrame) -> DataFrame:
    """Findings widened with vulnerability and image attributes (inner joins)."""
    v = vulns.select("vulnerability_id", "vulnerability_name", "severity")
    i = images.select("image_id", "image_name", "publisher", "created_at", "is_scanned")
    return (findings.join(v, "vulnerability_id").join(i, "image_id")
            .select("image_id", "vulnerability_id", "package_id", "fix_state",
                    "vulnerability_name", "severity", "image_name", "publisher",
                    "created_at", "is_scanned"))


def top_vulnerabilities_by_occurrence(findings: DataFrame, vulns: DataFrame,
                                      images: DataFrame, k: int = 20) -> DataFrame:
    """Vulnerabilities with the most findings of stored images."""
    known = findings.select("image_id", "vulnerability_id").join(
        images.select("image_id"), "image_id", "left_semi")
    counts = known.groupBy("vulnerability_id").agg(F.count(F.lit(1)).alias("occurrence_count"))
    named = counts.join(vulns.select("vulnerability_id", "vulnerability_name", "severity"),
                        "vulnerability_id")
    order = [F.col("occurrence_count").desc(), F.col("vulnerability_name").asc_nulls_last(),
             F.col("vulnerability_id").asc()]
    return _ranked(named, order, k).select("rank", "vulnerability_name", "severity",
                                           "occurrence_count")


def vulnerability_image_counts(findings: DataFrame, vulns: DataFrame,
                               images: DataFrame) -> DataFrame:
    """Per vulnerability id with findings: distinct images, findings, share of scanned.

    The distinct count is planned as an aggregate on (vulnerability, image)
    followed by a count per vulnerability; both stages combine map-side, so a
    vulnerability present in a large share of all images does not overload
    one task.
    """
    per = findings.groupBy("vulnerability_id").agg(
        F.count_distinct("image_id").alias("affected_images"),
        F.count(F.lit(1)).alias("findings"))
    v = vulns.select("vulnerability_id", "vulnerability_name", "severity") \
        .dropDuplicates(["vulnerability_id"])
    return (per.join(v, "vulnerability_id", "left")
            .crossJoin(F.broadcast(scanned_total(images)))
            .select("vulnerability_id", "vulnerability_name", "severity", "affected_images",
                    "findings",
                    F.try_divide(F.col("affected_images") * F.lit(100.0),
                                 F.col("total_scanned_images")).alias("scanned_share")))


def top_vulnerabilities_by_prevalence(findings: DataFrame, vulns: DataFrame,
                                      images: DataFrame, k: int = 20) -> DataFrame:
    """Vulnerabilities affecting the largest share of scanned images."""
    per = findings.groupBy("vulnerability_id").agg(
        F.count_distinct("image_id").alias("affected_images"))
    named = per.join(vulns.select("vulnerability_id", "vulnerability_name", "severity"),
                     "vulnerability_id")
    order = [F.col("affected_images").desc(), F.col("vulnerability_name").asc_nulls_last(),
             F.col("vulnerability_id").asc()]
    top = _ranked(named, order, k)
    return (top.crossJoin(F.broadcast(scanned_total(images)))
            .select("rank", "vulnerability_name", "severity", "affected_images",
                    "total_scanned_images",
                    F.try_divide(F.col("affected_images") * F.lit(100.0),
                                 F.col("total_scanned_images")).alias("percentage"))
            .orderBy("rank"))


def top_vulnerabilities_by_images(findings: DataFrame, vulns: DataFrame, k: int = 5) -> DataFrame:
    """Vulnerability names found in the most distinct images.

    Only distinct pairs of ids meet the names, which several ids may share.
    """
    named = findings.select("image_id", "vulnerability_id").distinct().join(
        vulns.select("vulnerability_id", "vulnerability_name"), "vulnerability_id")
    per = named.groupBy("vulnerability_name").agg(F.count_distinct("image_id").alias("image_count"))
    order = [F.col("image_count").desc(), F.col("vulnerability_name").asc_nulls_last()]
    return _ranked(per, order, k).select("rank", "vulnerability_name", "image_count")


def publisher_exposure(images: DataFrame, findings: DataFrame, k: int = 50) -> DataFrame:
    """Publishers whose images carry the most findings.

    Findings are counted per image before the join (the fact never meets the
    images table row by row), then summed per publisher with map-side
    combining, which absorbs a publisher holding a large share of images.
    Image ids are unique in the images table, so counting rows counts
    distinct images without a second aggregation level.
    """
    per_image = findings.groupBy("image_id").agg(F.count(F.lit(1)).alias("_n"))
    per_pub = (images.select("image_id", "publisher").join(per_image, "image_id", "left")
               .groupBy("publisher")
               .agg(F.count("image_id").alias("image_count"),
                    F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_vulnerabilities")))
    order = [F.col("total_vulnerabilities").desc(), F.col("publisher").asc_nulls_last()]
    return _ranked(per_pub, order, k).select("rank", "publisher", "image_count",
                                             "total_vulnerabilities")


def severities_per_image(findings: DataFrame, vulns: DataFrame) -> DataFrame:
    """Per image with findings: how many there are, and how many of each known severity in any case.

    Findings meet the severities after a count per image and vulnerability, so
    those of many packages travel as one row.
    """
    per = findings.groupBy("image_id", "vulnerability_id").agg(F.count(F.lit(1)).alias("_n"))
    known = per.join(vulns.select("vulnerability_id", F.upper("severity").alias("_severity")), "vulnerability_id", "left")
    return known.groupBy("image_id").agg(
        F.sum("_n").alias("findings"),
        *[F.sum(F.when(F.col("_severity") == b.upper(), F.col("_n")).otherwise(0)).alias(b.lower()) for b in C.SEVERITY_BUCKETS])


def publisher_severity_mix(images: DataFrame, findings: DataFrame, vulns: DataFrame, k: int = 50) -> DataFrame:
    """The publishers of :func:`publisher_exposure` with their findings split by severity.

    ``other`` holds other spellings, NULL and unknown vulnerabilities.
    """
    buckets = [b.lower() for b in C.SEVERITY_BUCKETS]
    per_pub = (images.select("image_id", "publisher").join(severities_per_image(findings, vulns), "image_id", "left")
               .groupBy("publisher")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("findings", *buckets)])
               .withColumnRenamed("findings", "total_vulnerabilities"))
    order = [F.col("total_vulnerabilities").desc(), F.col("publisher").asc_nulls_last()]
    other = F.col("total_vulnerabilities") - sum((F.col(b) for b in buckets), F.lit(0))
    return _ranked(per_pub, order, k).select("rank", "publisher", "total_vulnerabilities", *buckets, other.alias("other"))


def popularity_exposure(images: DataFrame, findings: DataFrame, vulns: DataFrame) -> DataFrame:
    """Findings per successfully scanned image by power of ten of its pull count.

    The median keeps one counter per distinct number of findings, which are few.
    """
    pulls = F.col("pull_count")
    power = F.when(pulls == 0, 0).otherwise(F.rpad(F.lit("1"), F.length(pulls.cast("string")), F.lit("0")).cast("bigint"))
    counted = (images.where((F.col("download_status") == C.SUCCESS) & (pulls >= 0))
               .select("image_id", power.alias("pulls_from"))
               .join(severities_per_image(findings, vulns), "image_id", "left")
               .select("pulls_from", F.coalesce("findings", F.lit(0)).alias("_n"), F.coalesce("critical", F.lit(0)).alias("_c")))
    images_here = F.count(F.lit(1))
    return counted.groupBy("pulls_from").agg(
        images_here.alias("images"), F.avg("_n").alias("mean_findings"), F.median("_n").alias("median_findings"),
        (F.count_if(F.col("_n") == 0) * 100.0 / images_here).alias("percent_clean"),
        (F.count_if(F.col("_c") > 0) * 100.0 / images_here).alias("percent_critical"))


def top_publishers(images: DataFrame, k: int = 10) -> DataFrame:
    per = images.groupBy("publisher").agg(F.count(F.lit(1)).alias("image_count"))
    order = [F.col("image_count").desc(), F.col("publisher").asc_nulls_last()]
    return _ranked(per, order, k).select("rank", "publisher", "image_count")


def vulnerability_reach_approx(findings: DataFrame, vulns: DataFrame,
                               log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct images per vulnerability.

    Sketches merge map-side and never shuffle (vulnerability, image) pairs. Those
    of vulnerabilities with few images stay small; 2^14 buckets keep the standard
    error below one percent.
    """
    per = findings.groupBy("vulnerability_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("image_id", log_buckets)).alias("approx_images"))
    v = vulns.select("vulnerability_id", "vulnerability_name").dropDuplicates(["vulnerability_id"])
    return (per.join(v, "vulnerability_id", "left")
            .select("vulnerability_id", "vulnerability_name",
                    F.greatest(F.col("approx_images"), F.lit(1)).cast("bigint").alias("approx_images")))


def package_exposure(findings: DataFrame, packages: DataFrame, k: int = 20) -> DataFrame:
    """Packages whose findings reach the most distinct images.

    Images are counted per package id before names are attached; distinct
    vulnerabilities are counted for the k winners alone. Findings whose package id
    resolves to no row are left out.
    """
    per = findings.groupBy("package_id").agg(
        F.count_distinct("image_id").alias("affected_images"),
        F.count(F.lit(1)).alias("findings"))
    p = packages.select("package_id", F.col("name").alias("package_name"),
                        F.col("version").alias("package_version"))
    named = per.join(p, "package_id")
    order = [F.col("affected_images").desc(), F.col("package_name").asc_nulls_last(),
             F.col("package_version").asc_nulls_last(), F.col("package_id").asc()]
    checkpoint_root(findings.sparkSession)
    top = _ranked(named, order, k).checkpoint()
    ids = F.broadcast(top.select("package_id"))
    vulnerabilities = (findings.join(ids, "package_id", "left_semi").groupBy("package_id")
                       .agg(F.count_distinct("vulnerability_id").alias("vulnerabilities")))
    return top.join(vulnerabilities, "package_id").select(
        "rank", "package_name", "package_version", "affected_images", "findings", "vulnerabilities")


def fix_availability(findings: DataFrame, vulns: DataFrame) -> DataFrame:
    """Findings and affected images per stored severity and fix state.

    The fact is first reduced per (vulnerability id, fix state, image), so the
    severity join sees one row per distinct triple rather than per package.
    """
    per = (findings.groupBy("vulnerability_id", "fix_state", "image_id")
           .agg(F.count(F.lit(1)).alias("_n")))
    sev = vulns.select("vulnerability_id", "severity")
    return (per.join(sev, "vulnerability_id")
            .groupBy("severity", "fix_state")
            .agg(F.sum("_n").cast("bigint").alias("findings"),
                 F.count_distinct("image_id").alias("affected_images"))
            .select("severity", "fix_state", "findings", "affected_images",
                    C.severity_rank("severity").alias("rank")))
