"""Loading scan attempts into the star schema.

Reports are decoded on the map side, exact repeats are dropped, and each distinct
attempt gets an outcome. Staging then adds its image id and a reject reason.
Everything else -- status updates, the two dimension merges, the fact merge and
the scan summaries -- is derived from the staged frame. Decoded attempts can be
stored, so the JSON is parsed a single time.

Ordering rules, so results never depend on arrival order or task scheduling:

* the latest accepted attempt of an image decides its state;
* among new rows, the first match by ``(attempted_at, image_name, match_pos)``
  gives a new vulnerability its severity and a new finding its fix state;
* stored rows always win over new ones;
* new ids are hashed from natural keys (see :func:`assign_ids`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscan.functions import columns as C
from fleetscan.sources.reports import ATTEMPT_KEY, decode_reports

# Reject reasons, in the order they are tested.
UNKNOWN_IMAGE = "unknown_image"
INVALID_JSON = "invalid_json"
BAD_SHAPE = "bad_shape"


def _first_match() -> Column:
    """Order key of a loaded match: earliest attempt, then name, then position."""
    return F.struct("attempted_at", "image_name", "match_pos")


def outcome() -> Column:
    """Image status an attempt claims; the first rule that applies wins.

    A failed pull beats a failed scan; the stderr test is case-sensitive. An
    empty or falsy report is a failed scan; anything else, invalid JSON
    included, is a success as far as the attempt goes.
    """
    stderr_hit = F.coalesce(F.col("pull_stderr").contains(C.MANIFEST_UNKNOWN_TEXT), F.lit(False))
    scan = F.col("scan_exit_code")
    return (F.when(F.col("pull_exit_code") != 0,
                   F.when(stderr_hit, F.lit(C.MANIFEST_UNKNOWN)).otherwise(F.lit(C.DOWNLOAD_FAILED)))
            .when(scan.isNull() | (scan != 0), F.lit(C.SCAN_FAILED))
            .when(~F.col("report_present") | F.coalesce(F.col("empty"), F.lit(False)),
                  F.lit(C.SCAN_FAILED))
            .otherwise(F.lit(C.SUCCESS)))


def decoded_attempts(attempts: DataFrame) -> DataFrame:
    """Decoded attempts, each with its outcome and its matches counted by severity.

    ``total_vulnerabilities`` counts all matches, the other counts those with
    exactly one spelling. They are taken inside each row, without a shuffle.
    """
    decoded = decode_reports(attempts)
    severities = F.coalesce(F.col("matches.severity"), F.array())

    def count_of(spelling: str) -> Column:
        return F.size(F.filter(severities, lambda s: s == F.lit(spelling))).cast("bigint")

    counts = {column: count_of(spelling) for spelling, column in zip(C.SEVERITY_BUCKETS, C.BUCKET_COLUMNS)}
    total = F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint")
    return decoded.withColumns({"outcome": outcome(), "total_vulnerabilities": total, **counts})


def distinct_decoded(attempts: DataFrame) -> DataFrame:
    """Decoded attempts with exact repeats removed."""
    return decoded_attempts(attempts).dropDuplicates(list(ATTEMPT_KEY))


def image_ids_by_name(images: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """``image_name -> image_id``, one row per name, optionally only for ``names``.

    Restricting to a batch's names first (a semi join, broadcast at run time
    when the batch is small) keeps a load from shuffling the whole images
    table; the aggregate then runs on the few matching rows.
    """
    if names is not None:
        images = images.join(names, "image_name", "left_semi")
    return images.groupBy("image_name").agg(F.min("image_id").alias("image_id"))


def stage_decoded(decoded: DataFrame, images: DataFrame, names: DataFrame) -> DataFrame:
    """Decoded attempts, whose images are listed in ``names``, with image id and reject reason.

    ``reason`` is NULL for accepted attempts; ``loaded`` marks accepted
    successes, whose reports are loaded.
    """
    staged = decoded.join(image_ids_by_name(images, names), "image_name", "left")
    success = F.col("outcome") == C.SUCCESS
    reason = (F.when(F.col("image_id").isNull(), F.lit(UNKNOWN_IMAGE))
              .when(success & ~F.col("valid"), F.lit(INVALID_JSON))
              .when(success & ~(F.col("is_object") & F.coalesce(F.col("shape_ok"), F.lit(False))),
                    F.lit(BAD_SHAPE)))
    return (staged.withColumn("reason", reason)
            .withColumn("loaded", F.col("reason").isNull() & success))


def stage_attempts(attempts: DataFrame, images: DataFrame) -> DataFrame:
    """One row per distinct attempt with outcome, image id and reject reason."""
    return stage_decoded(distinct_decoded(attempts), images, attempts.select("image_name").distinct())


def rejects(staged: DataFrame) -> DataFrame:
    """Rejected attempts: ``image_name, attempted_at, reason``."""
    return staged.where(F.col("reason").isNotNull()).select("image_name", "attempted_at", "reason")


def deciding_attempts(staged: DataFrame) -> DataFrame:
    """Per image, the accepted attempt with the latest ``attempted_at``.

    ``max_by`` is a mergeable aggregate, so hot images are combined map-side.
    """
    accepted = staged.where(F.col("reason").isNull())
    chosen = F.max_by(F.struct("outcome", "attempted_at", "image_size"), F.col("attempted_at"))
    return (accepted.groupBy("image_id", "image_name").agg(chosen.alias("d"))
            .select("image_id", "image_name",
                    F.col("d.outcome").alias("outcome"),
                    F.col("d.attempted_at").alias("attempted_at"),
                    F.col("d.image_size").alias("decided_size")))


def newer_than_stored(deciding: DataFrame, images: DataFrame) -> DataFrame:
    """Deciding attempts that were not made before the scan their image's state comes from."""
    scanned = images.where(F.col("last_scanned").isNotNull()).select("image_id", "last_scanned")
    later = F.col("last_scanned").isNull() | (F.col("attempted_at") >= F.col("last_scanned"))
    return deciding.join(scanned, "image_id", "left").where(later).drop("last_scanned")


def apply_status(images: DataFrame, deciding: DataFrame, unloaded: DataFrame | None = None) -> DataFrame:
    """Images with each decided image's status, scanned flag, time and size set.

    A success replaces the size with the report's (NULL included). A failure keeps
    the stored size: that in ``unloaded``, the images before earlier batches of the
    same attempts were loaded, if given.
    """
    dec = deciding.select("image_id", "outcome", F.col("attempted_at").alias("_at"), "decided_size")
    kept = F.col("image_size")
    if unloaded is not None:
        dec = dec.join(unloaded.select("image_id", F.col("image_size").alias("_kept")), "image_id", "left")
        kept = F.col("_kept")
    joined = images.join(dec, "image_id", "left")
    hit = F.col("outcome").isNotNull()
    return joined.select(
        "image_id", "image_name", "publisher", "created_at", "updated_at",
        "short_description", "pull_count",
        F.when(F.col("outcome") == C.SUCCESS, F.col("decided_size")).when(hit, kept)
         .otherwise(F.col("image_size")).alias("image_size"),
        F.when(hit, F.lit(True)).otherwise(F.col("is_scanned")).alias("is_scanned"),
        F.when(hit, F.col("outcome")).otherwise(F.col("download_status")).alias("download_status"),
        F.when(hit, F.col("_at")).otherwise(F.col("last_scanned")).alias("last_scanned"),
    )


def failed_status_rows(images: DataFrame, deciding: DataFrame) -> DataFrame:
    """Images decided by a failed pull or scan, with their new state."""
    dec = deciding.where(F.col("outcome") != C.SUCCESS)
    return (dec.join(images.select("image_id", "image_size"), "image_id")
            .select("image_id", "image_name", F.col("outcome").alias("download_status"),
                    F.lit(True).alias("is_scanned"), F.col("attempted_at").alias("last_scanned"),
                    "image_size"))


def success_status_rows(deciding: DataFrame) -> DataFrame:
    """Images decided by a loaded report, with their new state."""
    return (deciding.where(F.col("outcome") == C.SUCCESS)
            .select("image_id", "image_name", F.col("decided_size").alias("image_size"),
                    F.lit(C.SUCCESS).alias("download_status"), F.lit(True).alias("is_scanned"),
                    F.col("attempted_at").alias("last_scanned")))


def flatten_matches(decoded: DataFrame) -> DataFrame:
    """One row per match of each report whose top level holds a ``matches`` list."""
    return (decoded.where(F.col("matches").isNotNull())
            .select("image_name", "attempted_at",
                    F.posexplode("matches").alias("match_pos", "m"))
            .select("image_name", "attempted_at", F.col("match_pos").cast("int"),
                    "m.vulnerability_name", "m.severity", "m.package_name",
                    "m.package_version", "m.fix_state"))


def loaded_matches(staged: DataFrame) -> DataFrame:
    """Matches of loaded reports, with the image id of the named image."""
    return (staged.where(F.col("loaded"))
            .select("image_id", "image_name", "attempted_at",
                    F.posexplode(F.coalesce(F.col("matches"), F.array()))
                    .alias("match_pos", "m"))
            .select("image_id", "image_name", "attempted_at", F.col("match_pos").cast("int"),
                    "m.vulnerability_name", "m.severity", "m.package_name",
                    "m.package_version", "m.fix_state"))


def severity_conflicts(matches: DataFrame, vulns: DataFrame) -> DataFrame:
    """Stored vulnerabilities whose severity some match contradicts; a stored NULL differs from all.

    Matches are first counted per name and severity, so that a name that most
    reports share meets its stored row as a few rows. ``latest_severity`` is that
    of the last match by time, image name and position.
    """
    last = F.max(F.struct("attempted_at", "image_name", "match_pos")).alias("_last")
    stated = (matches.where(F.col("vulnerability_name").isNotNull() & F.col("severity").isNotNull())
              .groupBy("vulnerability_name", "severity").agg(F.count(F.lit(1)).alias("_n"), last))
    stored = vulns.withColumnRenamed("severity", "stored_severity")
    differs = C.null_safe_differs(F.col("severity"), F.col("stored_severity"))
    return (stored.join(stated, "vulnerability_name")
            .groupBy("vulnerability_id", "vulnerability_name", "stored_severity")
            .agg(F.sum("_n").alias("matches"),
                 F.sum(F.when(differs, F.col("_n")).otherwise(0)).alias("conflicting_matches"),
                 F.max_by("severity", "_last").alias("latest_severity"))
            .where(F.col("conflicting_matches") > 0))


def severity_counts(staged: DataFrame) -> DataFrame:
    """Per loaded report: all matches, and matches per exact severity spelling."""
    return staged.where(F.col("loaded")).select("image_id", "image_name", "attempted_at", "total_vulnerabilities",
                                                *C.BUCKET_COLUMNS)


def assign_ids(new: DataFrame, key_cols: list[str], stored_ids: DataFrame,
               id_col: str, kind: str) -> DataFrame:
    """Give each new row a hashed id that no stored row and no other new row has.

    Ids are ``xxhash64`` of the natural key, so they do not depend on batch
    order or splits. A key whose id clashes (with a stored id or another new
    key) takes the salted alternative hash instead.
    """
    first = new.withColumn(id_col, C.surrogate_id(kind, *key_cols))
    cand_ids = first.select(id_col)
    # Only stored ids equal to a candidate matter; the semi join keeps the
    # stored side from being shuffled whole.
    taken = (stored_ids.select(F.col(stored_ids.columns[0]).alias(id_col))
             .join(cand_ids, id_col, "left_semi"))
    ids = cand_ids.unionByName(taken)
    clashes = (ids.groupBy(id_col).count().where(F.col("count") > 1)
               .select(id_col, F.lit(True).alias("_clash")))
    salted = C.surrogate_id(kind, *key_cols, salt=1)
    return (first.join(clashes, id_col, "left")
            .withColumn(id_col, F.when(F.col("_clash"), salted).otherwise(F.col(id_col)))
            .drop("_clash"))


def new_vulnerabilities(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Vulnerabilities first seen in ``matches``, each with the severity of its first match (even NULL)."""
    cand = (matches.where(F.col("vulnerability_name").isNotNull())
            .groupBy("vulnerability_name")
            .agg(F.min_by("severity", _first_match()).alias("severity")))
    new = cand.join(stored.select("vulnerability_name"), "vulnerability_name", "left_anti")
    new = assign_ids(new, ["vulnerability_name"], stored.select("vulnerability_id"),
                     "vulnerability_id", "vulnerability")
    return new.select(*stored.columns)


def merge_vulnerabilities(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored vulnerabilities, which never change, plus those first seen in ``matches``."""
    return stored.unionByName(new_vulnerabilities(stored, matches))


def new_packages(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """(name, version) pairs first seen in ``matches``; pairs missing either part are never stored."""
    cand = (matches.where(F.col("package_name").isNotNull() & F.col("package_version").isNotNull())
            .select(F.col("package_name").alias("name"), F.col("package_version").alias("version"))
            .distinct())
    new = cand.join(stored.select("name", "version"), ["name", "version"], "left_anti")
    new = assign_ids(new, ["name", "version"], stored.select("package_id"), "package_id", "package")
    return new.select(*stored.columns)


def merge_packages(stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Stored packages plus the pairs first seen in ``matches``."""
    return stored.unionByName(new_packages(stored, matches))


def vulnerability_ids(vulns: DataFrame) -> DataFrame:
    """``vulnerability_name -> vulnerability_id``, one row per name."""
    return vulns.groupBy("vulnerability_name").agg(F.min("vulnerability_id").alias("vulnerability_id"))


def package_ids(packages: DataFrame) -> DataFrame:
    """``(name, version) -> package_id`` for versioned packages, one row per pair."""
    return (packages.where(F.col("version").isNotNull())
            .groupBy(F.col("name").alias("package_name"), F.col("version").alias("package_version"))
            .agg(F.min("package_id").alias("package_id")))


def resolve_matches(matches: DataFrame, vulns: DataFrame, packages: DataFrame) -> DataFrame:
    """Attach vulnerability and package ids; unresolved matches drop out.

    Equality never pairs NULLs, so NULL-keyed matches and NULL-version
    packages never resolve.
    """
    return (matches.where(F.col("image_id").isNotNull())
            .join(vulnerability_ids(vulns), "vulnerability_name")
            .join(package_ids(packages), ["package_name", "package_version"]))


def new_findings(stored: DataFrame, matches: DataFrame, vulns: DataFrame, packages: DataFrame) -> DataFrame:
    """One new finding per unseen (image, vulnerability, package).

    The first match of a key gives its fix state; stored findings win. Only
    stored findings of the batch's images are compared, so the fact table is
    filtered by a semi join instead of being shuffled whole.
    """
    keys = ["image_id", "vulnerability_name", "package_name", "package_version"]
    cand = (matches.where(F.col("image_id").isNotNull() & F.col("vulnerability_name").isNotNull()
                          & F.col("package_name").isNotNull()
                          & F.col("package_version").isNotNull())
            .groupBy(*keys).agg(F.min_by("fix_state", _first_match()).alias("fix_state")))
    resolved = resolve_matches(cand, vulns, packages)
    ids = ["image_id", "vulnerability_id", "package_id"]
    batch_images = resolved.select("image_id").distinct()
    relevant = stored.join(batch_images, "image_id", "left_semi")
    new = resolved.select(*ids, "fix_state").join(relevant.select(*ids), ids, "left_anti")
    return new.select(*stored.columns)


def merge_findings(stored: DataFrame, matches: DataFrame, vulns: DataFrame, packages: DataFrame) -> DataFrame:
    """Stored findings plus the new ones in ``matches``."""
    return stored.unionByName(new_findings(stored, matches, vulns, packages))


def new_scan_metadata(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """One summary per loaded report that ``stored`` lacks.

    Loading the same batch again adds nothing, and repeats already stored stay.
    Only the stored rows of the batch's images are compared.
    """
    loaded = severity_counts(staged).withColumnRenamed("attempted_at", "timestamp")
    # Set operations need columns of their own on either side, so each is named anew.
    new = loaded.select(*[F.col(c).alias(c) for c in stored.columns])
    held = stored.join(loaded.select("image_id").distinct(), "image_id", "left_semi").select(*stored.columns)
    return new.exceptAll(held)


def append_scan_metadata(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored summaries plus the new ones."""
    return stored.unionByName(new_scan_metadata(stored, staged))


def findings_by_name(findings: DataFrame, vulns: DataFrame, packages: DataFrame) -> DataFrame:
    """The fact table with natural keys instead of dimension ids.

    Ids that resolve to no dimension row give NULL names.
    """
    v = vulns.select("vulnerability_id", "vulnerability_name").dropDuplicates(["vulnerability_id"])
    p = (packages.select("package_id", F.col("name").alias("package_name"),
                         F.col("version").alias("package_version"))
         .dropDuplicates(["package_id"]))
    return (findings.join(v, "vulnerability_id", "left").join(p, "package_id", "left")
            .select("image_id", "vulnerability_name", "package_name", "package_version",
                    "fix_state"))


def ingest_summary(staged: DataFrame, deciding: DataFrame, images: DataFrame) -> DataFrame:
    """Per distinct image name in the batch: attempts, rejects, loaded reports
    and the status after the load (NULL for unknown names)."""
    per_image = staged.groupBy("image_name").agg(
        F.min("image_id").alias("image_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("loaded")).alias("accepted_reports"))
    dec = deciding.select("image_name", F.col("outcome").alias("_decided"))
    stored = images.select("image_id", F.col("download_status").alias("_stored"))
    return (per_image.join(dec, "image_name", "left").join(stored, "image_id", "left")
            .select("image_name", "image_id", "attempts", "rejected", "accepted_reports",
                    F.when(F.col("image_id").isNotNull(),
                           F.coalesce("_decided", "_stored")).alias("download_status")))
