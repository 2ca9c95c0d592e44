"""Decoding scanner JSON reports.

A report is reduced on the map side to the few fields a load reads. Its source and
each of its matches are read as a value of Spark's VARIANT type, which keeps the
difference between a missing key and an explicit JSON ``null``, as the validation
rules need, and allows type checks on leaves, so a number where a string is
expected reads as NULL instead of being stringified. The size limit of VARIANT
thus holds for one match, not for the whole report.

Only the compact result (flags, sizes and one small struct per match) travels
through later shuffles; the raw text, often tens of kilobytes, never does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WS = "[ \\t\\n\\r]*"
# A valid JSON text whose value is falsy: null, false, numeric zero, "", {} or [].
_EMPTY_VALUE = (f'^{_WS}(null|false|""|\\{{{_WS}\\}}|\\[{_WS}\\]'
                f'|-?0(\\.0+)?([eE][+-]?[0-9]+)?){_WS}$')
# A valid JSON text whose top-level value is an object.
_OBJECT_START = f"^{_WS}\\{{"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Columns that identify one attempt row exactly; the report enters by digest
# so that de-duplication shuffles 32 bytes instead of the whole text.
ATTEMPT_KEY = ("image_name", "attempted_at", "pull_exit_code", "pull_stderr",
               "scan_exit_code", "report_digest")


def _vget(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _is_object(v: Column) -> Column:
    """True when a variant holds a JSON object (false for null, missing, others)."""
    return F.try_variant_get(v, "$", "struct<_probe: variant>").isNotNull()


def _present_but_not_object(v: Column) -> Column:
    return v.isNotNull() & ~_is_object(v)


def _string_leaf(m: Column, path: str) -> Column:
    """The string at ``path``; NULL when missing, JSON null or not a string."""
    leaf = _vget(m, path)
    return F.when(F.schema_of_variant(leaf) == "STRING", F.variant_get(leaf, "$", "string"))


def _bad_match(m: Column) -> Column:
    """A match element that the loader could not read: it or a nested object is
    JSON null or of another kind."""
    vuln = _vget(m, "$.vulnerability")
    return (~_is_object(m)
            | _present_but_not_object(vuln)
            | _present_but_not_object(_vget(m, "$.artifact"))
            | (_is_object(vuln) & _present_but_not_object(_vget(m, "$.vulnerability.fix"))))


def _match_struct(m: Column) -> Column:
    return F.struct(
        _string_leaf(m, "$.vulnerability.id").alias("vulnerability_name"),
        _string_leaf(m, "$.vulnerability.severity").alias("severity"),
        _string_leaf(m, "$.artifact.name").alias("package_name"),
        _string_leaf(m, "$.artifact.version").alias("package_version"),
        _string_leaf(m, "$.vulnerability.fix.state").alias("fix_state"),
    )


def decode_reports(attempts: DataFrame) -> DataFrame:
    """Add the decoded report fields to each attempt row; drop the raw text.

    Added columns:

    * ``report_present`` -- report_json is not NULL.
    * ``valid``       -- the whole text is exactly one JSON value.
    * ``empty``       -- valid and falsy (null, false, 0, "", {} or []); NULL when invalid.
    * ``is_object``   -- valid and the top level is an object.
    * ``match_count`` -- length of ``matches`` for an object holding a list, 0 when
      the key is missing, NULL otherwise.
    * ``image_size``  -- ``source.target.imageSize`` when it is an integer.
    * ``shape_ok``    -- for objects: every object the loader reads is an object
      where present (``matches`` a list); NULL when not an object.
    * ``matches``     -- one struct of five strings per match when ``matches`` is a
      list; fields that are missing, null or not strings are NULL.
    * ``report_digest`` -- SHA-256 of the text, the report's part of the attempt key.
    """
    # Of a repeated key, the last value counts, as in most JSON readers.
    attempts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parsed value is its own column so that it is computed once per row
    # and not inlined into each expression that reads it.
    parsed = attempts.withColumn("_r", F.from_json("report_json", "source variant, matches array<variant>"))
    text = F.col("report_json")
    source, matches = F.col("_r.source"), F.col("_r.matches")
    # Parsers stop after the first value. Between two marks that the text can't
    # hold, anything that follows it moves or hides the second mark.
    mark = F.sha2(text, 256)
    framed = F.concat(F.lit('["'), mark, F.lit('",'), text, F.lit(',"'), mark, F.lit('"]'))
    valid = F.coalesce((F.json_array_length(framed) == 3) & (F.get_json_object(framed, "$[2]") == mark), F.lit(False))
    # Null and missing matches read alike, so the keys are listed where there is no list.
    has_matches = matches.isNotNull() | F.coalesce(F.array_contains(F.json_object_keys(text), "matches"), F.lit(False))
    size_leaf = _vget(source, "$.target.imageSize")

    staged = parsed.select(
        *[c for c in attempts.columns if c != "report_json"],
        text.isNotNull().alias("report_present"),
        F.sha2(text, 256).alias("report_digest"),
        valid.alias("valid"),
        F.when(valid, text.rlike(_EMPTY_VALUE)).alias("empty"),
        F.when(valid, text.rlike(_OBJECT_START)).otherwise(F.lit(False)).alias("is_object"),
        has_matches.alias("_has_matches"),
        matches.alias("_matches"),
        F.when(F.schema_of_variant(size_leaf).isin(*_INTEGER_KINDS),
               F.variant_get(size_leaf, "$", "bigint")).alias("image_size"),
        (_present_but_not_object(source)
         | (_is_object(source) & _present_but_not_object(_vget(source, "$.target")))).alias("_bad_source"),
    )
    obj = F.col("is_object")
    arr = F.col("_matches")
    return staged.select(
        *[c for c in staged.columns if not c.startswith("_") and c != "image_size"],
        F.when(obj, F.col("image_size")).alias("image_size"),
        F.when(obj & ~F.col("_has_matches"), F.lit(0))
         .when(obj & arr.isNotNull(), F.size(arr)).cast("int").alias("match_count"),
        F.when(obj, ~(F.col("_bad_source") | (F.col("_has_matches") & arr.isNull())
                      | F.coalesce(F.exists(arr, _bad_match), F.lit(False)))).alias("shape_ok"),
        F.when(obj, F.transform(arr, _match_struct)).alias("matches"),
    )
