"""Report-loading jobs over a warehouse folder.

``report_ingest`` is the whole load: it stages the batch once (decode, drop
exact repeats, classify, validate) and writes it, so the JSON is parsed a
single time. From the staged rows it derives the rejects table, the images with
their new states, and the rows to add to the other four tables, and publishes
them together. The other jobs expose one step each, for inspection and testing;
the ones that change a table write it whole and return its rows.

A load's result does not depend on how attempts are split into batches, or in
which order these arrive. An image keeps its state when a late attempt is older.
The first match of a new vulnerability or finding decides its severity or fix
state, and it may come with a later batch. So the staged attempts of past loads
stay part of the warehouse, and what they added is derived again together with
the new ones, until ``close_loads`` makes it final.

Written tables go to ``out_dir`` (default: a fresh folder under the
session's checkpoint folder); inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscan.operators import ingest as I
from fleetscan.plans.tables import load
from fleetscan.session import new_run_dir
from fleetscan.sources import schemas
from fleetscan.sources.reports import ATTEMPT_KEY, decode_reports
from fleetscan.sources.tables import new_part, publish, published_parts, read_parquet, read_parts, table_parts, write_table


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, label)


def _staged(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    attempts, images = load(spark, warehouse_dir, "attempts", "images")
    return I.stage_attempts(attempts, images)


def report_parse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Each attempt's report decoded: validity, emptiness, match count, size."""
    (attempts,) = load(spark, warehouse_dir, "attempts")
    decoded = decode_reports(attempts.where(F.col("report_json").isNotNull()))
    return decoded.select("image_name", "attempted_at", "valid", "empty", "match_count",
                          "image_size")


def outcome_classify(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The image status each distinct attempt claims."""
    (attempts,) = load(spark, warehouse_dir, "attempts")
    return I.distinct_decoded(attempts).select(
        "image_name", "attempted_at", F.col("outcome").alias("download_status"))


def image_size_extract(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The image size each distinct object report states."""
    (attempts,) = load(spark, warehouse_dir, "attempts")
    return (I.distinct_decoded(attempts).where(F.col("is_object"))
            .select("image_name", "attempted_at", "image_size"))


def match_flatten(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """One row per match of each distinct report holding a matches list."""
    (attempts,) = load(spark, warehouse_dir, "attempts")
    return I.flatten_matches(I.distinct_decoded(attempts))


def severity_conflicts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Stored vulnerabilities whose severity newer reports contradict."""
    (vulns,) = load(spark, warehouse_dir, "vulnerabilities")
    return I.severity_conflicts(match_flatten(spark, warehouse_dir), vulns)


def report_rejects(spark: SparkSession, warehouse_dir: str,
                   out_dir: str | None = None) -> DataFrame:
    """Write and return the attempts that must not change the warehouse."""
    out = _out(spark, out_dir, "report-rejects")
    return write_table(I.rejects(_staged(spark, warehouse_dir)), f"{out}/rejects",
                       schemas.REJECTS)


def scan_severity_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Per loaded report: all matches and the six exact severity buckets."""
    return I.severity_counts(_staged(spark, warehouse_dir)).drop("image_id")


def finding_key_lookup(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Loaded matches resolved to ids against the stored dimensions."""
    attempts, images, vulns, packages = load(spark, warehouse_dir, "attempts", "images",
                                             "vulnerabilities", "packages")
    matches = I.loaded_matches(I.stage_attempts(attempts, images))
    return I.resolve_matches(matches, vulns, packages).select(
        "image_name", "attempted_at", "match_pos", "image_id", "vulnerability_id",
        "package_id", "fix_state")


def _status_job(spark, warehouse_dir, out_dir, label, rows_of):
    attempts, images = load(spark, warehouse_dir, "attempts", "images")
    deciding = I.deciding_attempts(I.stage_attempts(attempts, images))
    out = _out(spark, out_dir, label)
    dec = write_table(deciding, f"{out}/deciding")
    write_table(I.apply_status(images, dec), f"{out}/images", schemas.IMAGES)
    return rows_of(images, dec)


def status_mark_failed(spark: SparkSession, warehouse_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Images whose deciding attempt failed, with their new state (images written)."""
    return _status_job(spark, warehouse_dir, out_dir, "status-failed", I.failed_status_rows)


def status_mark_success(spark: SparkSession, warehouse_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Images whose deciding attempt loaded a report, with their new state."""
    return _status_job(spark, warehouse_dir, out_dir, "status-success",
                       lambda images, dec: I.success_status_rows(dec))


def _matches(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    attempts, images = load(spark, warehouse_dir, "attempts", "images")
    return I.loaded_matches(I.stage_attempts(attempts, images))


def vulnerability_merge(spark: SparkSession, warehouse_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write and return the vulnerability dimension with first-seen names added."""
    (vulns,) = load(spark, warehouse_dir, "vulnerabilities")
    merged = I.merge_vulnerabilities(vulns, _matches(spark, warehouse_dir))
    out = _out(spark, out_dir, "vulnerability-merge")
    return write_table(merged, f"{out}/vulnerabilities", schemas.VULNERABILITIES)


def package_merge(spark: SparkSession, warehouse_dir: str,
                  out_dir: str | None = None) -> DataFrame:
    """Write and return the package dimension with first-seen pairs added."""
    (packages,) = load(spark, warehouse_dir, "packages")
    merged = I.merge_packages(packages, _matches(spark, warehouse_dir))
    out = _out(spark, out_dir, "package-merge")
    return write_table(merged, f"{out}/packages", schemas.PACKAGES)


def finding_merge(spark: SparkSession, warehouse_dir: str,
                  out_dir: str | None = None) -> DataFrame:
    """Write the merged fact (and dimensions); return it with natural keys."""
    vulns, packages, findings = load(spark, warehouse_dir, "vulnerabilities", "packages",
                                     "image_vulnerabilities")
    out = _out(spark, out_dir, "finding-merge")
    matches = write_table(_matches(spark, warehouse_dir), f"{out}/loaded_matches")
    v = write_table(I.merge_vulnerabilities(vulns, matches), f"{out}/vulnerabilities",
                    schemas.VULNERABILITIES)
    p = write_table(I.merge_packages(packages, matches), f"{out}/packages", schemas.PACKAGES)
    f = write_table(I.merge_findings(findings, matches, v, p), f"{out}/image_vulnerabilities",
                    schemas.FINDINGS)
    return I.findings_by_name(f, v, p)


def scan_metadata_append(spark: SparkSession, warehouse_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write and return the scan summary log with one row per loaded report."""
    (meta,) = load(spark, warehouse_dir, "scan_metadata")
    out = _out(spark, out_dir, "scan-metadata")
    merged = I.append_scan_metadata(meta, _staged(spark, warehouse_dir))
    return write_table(merged, f"{out}/scan_metadata", schemas.SCAN_METADATA)


def surrogate_keys(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Ids given to the vulnerability names and package pairs a load adds."""
    vulns, packages = load(spark, warehouse_dir, "vulnerabilities", "packages")
    matches = _matches(spark, warehouse_dir)
    new_v = I.merge_vulnerabilities(vulns, matches).join(
        vulns.select("vulnerability_id"), "vulnerability_id", "left_anti")
    new_p = I.merge_packages(packages, matches).join(
        packages.select("package_id"), "package_id", "left_anti")
    return new_v.select(F.lit("vulnerability").alias("kind"),
                        F.col("vulnerability_name").alias("name"),
                        F.lit(None).cast("string").alias("version"),
                        F.col("vulnerability_id").alias("id")).unionByName(
        new_p.select(F.lit("package").alias("kind"), "name", "version",
                     F.col("package_id").alias("id")))


#: Tables that loads add rows to. In a version, ``before_loads/<table>`` names a table's folders as they were before.
GROWING = ("vulnerabilities", "packages", "image_vulnerabilities", "scan_metadata")
BEFORE = "before_loads/"
LOADS = "staged_attempts"


def write_load(images: DataFrame, before: dict[str, DataFrame], staged: DataFrame, batch: DataFrame | None,
               out: str) -> tuple[dict[str, str], DataFrame]:
    """Write what loading changes; return each table's new folder, and the batch's summary.

    ``staged`` holds all attempts since the tables in ``before``, repeats between
    batches included, and ``batch`` the distinct new ones (None: all are new). These
    change the states of ``images``. For images and rejects the new folder holds the
    whole table, for the others the rows added to ``before``.
    """
    new = {name: new_part(out, name) for name in ("images", "rejects", *GROWING)}
    work = new_part(out, "load")
    attempts = write_table(staged.drop("matches").dropDuplicates(list(ATTEMPT_KEY)), f"{work}/attempts")
    write_table(I.rejects(attempts), new["rejects"], schemas.REJECTS)
    write_table(I.new_scan_metadata(before["scan_metadata"], attempts), new["scan_metadata"], schemas.SCAN_METADATA)

    batch = attempts if batch is None else batch
    deciding = write_table(I.newer_than_stored(I.deciding_attempts(batch), images), f"{work}/deciding")
    write_table(I.apply_status(images, deciding, before["images"]), new["images"], schemas.IMAGES)

    matches = write_table(I.loaded_matches(staged), f"{work}/matches")
    vulns, packages = before["vulnerabilities"], before["packages"]
    vulns = vulns.unionByName(write_table(I.new_vulnerabilities(vulns, matches), new["vulnerabilities"], schemas.VULNERABILITIES))
    packages = packages.unionByName(write_table(I.new_packages(packages, matches), new["packages"], schemas.PACKAGES))
    write_table(I.new_findings(before["image_vulnerabilities"], matches, vulns, packages),
                new["image_vulnerabilities"], schemas.FINDINGS)
    return new, I.ingest_summary(batch, deciding, images)


def report_ingest(spark: SparkSession, warehouse_dir: str, out_dir: str | None = None,
                  attempts_path: str | None = None) -> DataFrame:
    """Load a batch of scan attempts and publish the changed warehouse in ``out_dir``.

    Returns one row per distinct image name in the batch: image id, distinct
    attempts, rejected attempts, loaded reports and the status after the load.
    ``out_dir`` may be ``warehouse_dir`` itself.
    """
    out, parts = _out(spark, out_dir, "report-ingest"), table_parts(spark, warehouse_dir)
    before_parts = {name: parts.get(BEFORE + name, parts[name]) for name in ("images", *GROWING)}
    before = {name: read_parts(spark, paths, name) for name, paths in before_parts.items()}
    images = read_parts(spark, parts["images"], "images")
    if attempts_path:
        attempts = read_parquet(spark, attempts_path, schemas.ATTEMPTS)
    else:
        attempts = read_parts(spark, parts["attempts"], "attempts")

    loads = [*parts.get(LOADS, []), new_part(out, LOADS)]
    batch = write_table(I.stage_attempts(attempts, images), loads[-1])
    new, summary = write_load(images, before, spark.read.schema(batch.schema).parquet(*loads), batch, out)
    publish(spark, out, parts | {LOADS: loads, "images": [new["images"]], "rejects": [new["rejects"]]}
            | {BEFORE + name: paths for name, paths in before_parts.items()}
            | {name: [*before_parts[name], new[name]] for name in GROWING})
    return summary


def close_loads(spark: SparkSession, warehouse_dir: str) -> None:
    """Make what was loaded so far final, so that later loads no longer read it again.

    After this, an attempt that arrives late adds its findings, but changes no
    severity or fix state that came with a newer one.
    """
    parts = published_parts(spark, warehouse_dir)
    publish(spark, warehouse_dir, {name: paths for name, paths in parts.items()
                                   if name != LOADS and not name.startswith(BEFORE)})
