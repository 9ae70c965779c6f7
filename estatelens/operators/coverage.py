"""Coverage of a collection: which evidence was observed, and how completely.

All inputs here are small (one row per evidence or per attempted source),
so windows over them are cheap; they never touch evidence rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INCOMPLETE = ("partial", "unavailable", "failed", "interrupted")
# Listing order of run statuses.
STATUS_ORDER = ["failed", "unavailable", "partial", "complete"]
# Sources that are populated only by activity: at a lower edition they exist
# but stay empty, so zero rows is unmeasured rather than zero.
ACTIVITY_PATTERN = r"(_heat|_history|_usage)$"
DEPLOYMENT_WIDE_NOTE = "deployment-wide"
RUN_ERROR_SHOWN = 300
PROFILES = ["lite", "standard"]


def resolve_runs(attempts: DataFrame, profile: str = "standard") -> DataFrame:
    """One coverage row per evidence from its ordered source attempts.

    ``attempts``: evidence, attempt_order, source_label, outcome ('success',
    'partial', 'unavailable' or 'failed'), rows, error, min_profile.
    Sources above ``profile`` are skipped; the first success (or partial)
    wins; 'unavailable' falls through to the next source; a real failure
    stops. The note names the sources that fell through before the decider.
    """
    rank = F.array_position(F.array(*[F.lit(p) for p in PROFILES]), F.col("min_profile"))
    # An unknown or missing profile (position 0 or NULL) is not gated.
    allowed = F.coalesce(rank, F.lit(0)) <= PROFILES.index(profile) + 1
    a = attempts.withColumn("_allowed", allowed)
    deciding = a.filter(F.col("_allowed") & F.col("outcome").isin("success", "partial", "failed"))
    w = Window.partitionBy("evidence").orderBy("attempt_order")
    first = (deciding.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
             .select("evidence", F.col("attempt_order").alias("_decider"),
                     F.col("outcome").alias("_outcome"), F.col("source_label").alias("source_used"),
                     F.col("rows").alias("rows_written"), F.col("error").alias("error_detail")))
    fell = (a.join(first, "evidence", "left")
             .filter(F.col("_allowed") & (F.col("outcome") == "unavailable")
                     & (F.col("_decider").isNull() | (F.col("attempt_order") < F.col("_decider"))))
             .groupBy("evidence")
             .agg(F.array_join(F.array_sort(F.collect_list(
                 F.struct("attempt_order", "source_label"))).getField("source_label"), ", ")
                  .alias("_fell")))
    skipped = (a.filter(~F.col("_allowed")).groupBy("evidence")
                .agg(F.array_join(F.array_sort(F.collect_list("source_label")), ", ").alias("_skipped")))
    names = attempts.select("evidence").distinct()
    status = (F.when(F.col("_outcome") == "success", "complete")
               .when(F.col("_outcome") == "partial", "partial")
               .when(F.col("_outcome") == "failed", "failed")
               .otherwise("unavailable"))
    note = F.concat_ws("; ",
                       F.when(F.col("_fell").isNotNull(), F.concat(F.lit("unavailable first: "), F.col("_fell"))),
                       F.when(F.col("_skipped").isNotNull(),
                              F.concat(F.lit("skipped above profile: "), F.col("_skipped"))))
    return (names.join(first, "evidence", "left").join(fell, "evidence", "left")
            .join(skipped, "evidence", "left")
            .select("evidence", status.alias("status"), "source_used",
                    F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                    "error_detail", F.nullif(note, F.lit("")).alias("note"),
                    (F.col("_outcome") == "failed").alias("retryable")))


def gaps(runs: DataFrame) -> DataFrame:
    """Evidence whose run is partial, unavailable, failed or interrupted."""
    return runs.filter(F.col("status").isin(*INCOMPLETE))


def status_rank(status: Column) -> Column:
    """Position in STATUS_ORDER; other statuses after them (array_position gives 0 when absent)."""
    pos = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), status)
    return F.when(pos > 0, pos).otherwise(F.lit(len(STATUS_ORDER) + 1))


def coverage_listing(runs: DataFrame, visibility_bound: DataFrame | None = None) -> DataFrame:
    """Runs ordered failed, unavailable, partial, complete, others; with marks.

    ``visibility_bound``: (evidence, source_label) pairs whose source lists
    only what the reader may see; such runs get 'role-visible only'.
    """
    r = runs
    if visibility_bound is not None:
        vb = F.broadcast(visibility_bound.select("evidence", F.col("source_label").alias("source_used"),
                                                 F.lit(True).alias("_vb")))
        r = r.join(vb, ["evidence", "source_used"], "left")
    else:
        r = r.withColumn("_vb", F.lit(None).cast("boolean"))
    role_visible = F.coalesce(F.col("_vb"), F.lit(False)) & F.col("status").isin("complete", "partial")
    detail = F.coalesce(F.col("error_detail"), F.lit(""))
    not_scoped = (F.col("status") == "complete") & detail.contains(DEPLOYMENT_WIDE_NOTE)
    return (r.select("evidence", "status", F.coalesce("source_used", F.lit("-")).alias("source_used"),
                     F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
                     role_visible.alias("role_visible_only"), not_scoped.alias("not_scoped"),
                     F.when(F.col("status") != "complete", detail).alias("detail"),
                     status_rank(F.col("status")).alias("_rank"))
             .orderBy("_rank", "evidence").drop("_rank"))


def coverage_strip(runs: DataFrame) -> DataFrame:
    """Each run in exactly one bucket; edition-limited activity sources apart from real zeros.

    A complete run with zero rows whose source needs a higher edition is
    'edition_limited' when the source records activity (never populated
    below that edition, so unmeasured) and 'complete' when it lists objects
    (the feature cannot exist there: a real zero).
    """
    st = F.col("status")
    activity = F.col("evidence").rlike(ACTIVITY_PATTERN) | (F.col("evidence") == "table_read_heat")
    gated = (st == "complete") & (F.coalesce(F.col("rows_written"), F.lit(0)) == 0) \
        & (F.col("min_edition") == "ENTERPRISE")
    bucket = (F.when(st == "not_requested", "not_requested")
               .when(st == "failed", "failed")
               .when(st.isin("unavailable", "partial", "interrupted"), "unavailable")
               .when(gated & activity, "edition_limited")
               .when(st == "complete", "complete")
               .otherwise("other"))
    return runs.select("evidence", "status", "rows_written", bucket.alias("bucket"))


def coverage_strip_summary(strip: DataFrame) -> DataFrame:
    return strip.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_runs")).orderBy("bucket")


def interrupt_repair(spark: SparkSession, manifest: Sequence[str], runs: DataFrame) -> DataFrame:
    """Evidence of the manifest with no run row: recorded as interrupted and retryable."""
    names = spark.createDataFrame([(n,) for n in manifest], "evidence string")
    missing = names.join(runs.select("evidence"), "evidence", "left_anti")
    return missing.select("evidence", F.lit("interrupted").alias("status"),
                          F.lit(0).cast("bigint").alias("rows_written"),
                          F.lit(True).alias("retryable"))


def resume_worklist(spark: SparkSession, manifest: Sequence[str], runs: DataFrame) -> DataFrame:
    """Evidence to run again: all but complete or not_requested."""
    names = spark.createDataFrame([(n,) for n in manifest], "evidence string")
    kept = runs.filter(F.col("status").isin("complete", "not_requested")).select("evidence")
    return names.join(kept, "evidence", "left_anti")


def panel_extract_runs(runs: DataFrame) -> DataFrame:
    """Runs for the dashboard, ordered by status, error text cut to 300 characters."""
    return (runs.select("evidence", "status", "source_used", "rows_written",
                        F.substring(F.col("error_detail"), 1, RUN_ERROR_SHOWN).alias("error_detail"),
                        status_rank(F.col("status")).alias("_rank"))
            .orderBy("_rank", "evidence").drop("_rank"))


def resume_plan(extractors: DataFrame, attempts: DataFrame) -> DataFrame:
    """What each extractor of each collection achieved, and whether a resumed run must redo it.

    Sources are tried in order; one that is unavailable is passed over, and the first other one
    decides. An extractor without any attempt was interrupted. The deciding attempt is a minimum per
    key, so attempts are reduced in each task before the shuffle.
    """
    keys = ["collection_id", "extractor"]
    decides = ~F.col("outcome").eqNullSafe("unavailable")
    tried = attempts.groupBy(*keys).agg(F.min(F.when(decides, F.struct(
        "source_order", "outcome", "source_label", "rows_read", "visibility_bound"))).alias("first")).withColumn("tried", F.lit(True))
    status = (F.when((F.col("profile") == "lite") & (F.col("min_profile") == "standard"), "not_requested")
              .when(F.col("tried").isNull(), "interrupted")
              .when(F.col("first").isNull(), "unavailable")
              .when(F.col("first.outcome") == "success", "complete")
              .when(F.col("first.outcome") == "partial", "partial").otherwise("failed"))
    read = F.col("status").isin("complete", "partial")
    return (extractors.select(*keys, "profile", "min_profile").join(tried, keys, "left").withColumn("status", status)
            .select(*keys, "status", F.when(read, F.col("first.source_label")).alias("source_used"),
                    F.when(read, F.col("first.rows_read")).alias("rows_written"),
                    ((F.col("status") == "partial") | ((F.col("status") == "complete")
                     & F.coalesce(F.col("first.visibility_bound"), F.lit(False)))).alias("lower_bound"),
                    (~F.col("status").isin("complete", "not_requested")).alias("redo")))
