"""Order and reach in graphs of catalog objects, in rounds of joins without a depth limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.params import CollectionParams
from estatelens.session import new_run_folder, remove_own_folder, stored

OBJECT_PARTS = ("object_database", "object_schema", "object_name")


def _object(side: str) -> Column:
    """(database, schema, name) of one side of a dependency; NULL if a part is missing."""
    parts = [F.col(f"{side}_{part}") for part in ("database", "schema", "object_name")]
    named = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return F.when(named, F.struct(*[p.alias(name) for p, name in zip(parts, OBJECT_PARTS, strict=True)]))


def _waves(objects: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """(id, wave) for ``objects`` (id) under ``links`` (id, refers_to); NULL for rings and what needs them.

    A link says that an object's wave lies at least ``steps`` above another's. Each round settles links
    to objects without open links, and lets links to an object with a single open link skip it, which
    halves long chains. A path with more steps than there are objects runs in a ring, as does whatever is
    still open when a round changes nothing.
    """
    spark = objects.sparkSession
    ring = objects.count()
    waves = stored(objects.select("id", F.lit(0).cast("bigint").alias("wave")), f"{folder}/waves-0")
    links = stored(links.withColumn("steps", F.lit(1).cast("bigint")), f"{folder}/links-0")
    turn, seen = 0, None
    while True:
        now = links.agg(F.count("*"), F.sum("steps")).first()
        if not now[0] or now == seen:
            break
        seen, turn = now, turn + 1
        onward = links.groupBy("id").agg(F.count("*").alias("open"), F.first("refers_to").alias("next"), F.first("steps").alias("more"))
        state = waves.join(onward, "id", "left").select(F.col("id").alias("refers_to"), "wave", "open", "next", "more")
        circular = (F.col("id") == F.col("refers_to")) | (F.col("wave") >= ring)
        skips = F.col("open") == 1
        beyond = F.col("steps") + F.col("more")
        circular = circular | F.coalesce(skips & ((F.col("next") == F.col("id")) | (beyond >= ring)), F.lit(False))
        moved = stored(links.join(state, "refers_to").select(
            "id",
            F.when(circular, F.lit(ring)).when(F.col("open").isNull() | skips, F.least(F.col("wave") + F.col("steps"), F.lit(ring))).alias("wave"),
            F.when(~circular & skips, F.col("next")).when(~circular & (F.col("open") > 1), F.col("refers_to")).alias("refers_to"),
            F.when(skips, beyond).otherwise(F.col("steps")).alias("steps")), f"{folder}/moved-{turn}")
        known = moved.groupBy("id").agg(F.max("wave").alias("known"))
        waves = stored(waves.join(known, "id", "left").select("id", F.greatest("wave", "known").alias("wave")), f"{folder}/waves-{turn}")
        links = stored(moved.filter("refers_to is not null").groupBy("id", "refers_to").agg(F.max("steps").alias("steps")), f"{folder}/links-{turn}")
        for old in (f"waves-{turn - 1}", f"links-{turn - 1}", f"moved-{turn}"):
            remove_own_folder(spark, f"{folder}/{old}")
    return (waves.join(links.select("id").distinct().withColumn("stuck", F.lit(True)), "id", "left")
            .select("id", F.when(F.col("stuck").isNull() & (F.col("wave") < ring), F.col("wave")).alias("wave")))


def rebuild_order(dependencies: DataFrame) -> DataFrame:
    """The wave in which each object can be rebuilt, with its direct references both ways.

    Objects of wave 0 refer to nothing; every other one follows all that it refers to. Objects in a ring,
    and those that need one, have no wave.
    """
    folder = new_run_folder(dependencies.sparkSession, "rebuild_order")
    sides = dependencies.select(_object("referencing").alias("object"), _object("referenced").alias("refers_to")).distinct()
    objects = stored(sides.select(F.explode(F.array("object", "refers_to")).alias("object")).filter("object is not null")
                     .distinct().withColumn("id", F.monotonically_increasing_id()), f"{folder}/objects")
    links = stored(sides.join(objects, "object")
                   .join(objects.select(F.col("object").alias("refers_to"), F.col("id").alias("to")), "refers_to")
                   .select("id", F.col("to").alias("refers_to")), f"{folder}/references")
    out = links.groupBy("id").agg(F.count("*").alias("n_references"))
    into = links.groupBy(F.col("refers_to").alias("id")).agg(F.count("*").alias("n_referenced_by"))
    return (objects.join(_waves(objects, links, folder), "id").join(out, "id", "left").join(into, "id", "left")
            .select("object.*", "wave", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_references", "n_referenced_by")]))


def tables_in_use(tables: DataFrame, lineage: DataFrame, params: CollectionParams) -> DataFrame:
    """For each listed table its own reads, and how many flows lead from it to a table that is read.

    Each round asks which tables feed those found in the round before; only new ones are stored, so
    rings end and no table is searched twice.
    """
    spark = tables.sparkSession
    folder = new_run_folder(spark, "tables_in_use")
    source, target = F.col("source_table_full_name"), F.col("target_table_full_name")
    events = lineage.filter((F.col("event_date") >= params.start_date_lit) & source.isNotNull())
    reads = stored(events.filter(target.isNull()).groupBy(source.alias("name"))
                   .agg(F.count("*").alias("n_reads"), F.max("event_date").alias("last_read")), f"{folder}/reads")
    flows = stored(events.filter(source != target).select(source.alias("name"), target.alias("feeds")).distinct(), f"{folder}/flows")
    latest, steps, reached = reads.select("name"), 0, f"{folder}/reached"
    while not latest.isEmpty():
        latest.write.parquet(f"{reached}/steps={steps}")
        latest = spark.read.schema("name string").parquet(f"{reached}/steps={steps}")
        known = spark.read.schema("name string, steps bigint").parquet(reached)
        steps += 1
        latest = stored(flows.join(latest.withColumnRenamed("name", "feeds"), "feeds", "left_semi").select("name").distinct()
                        .join(known, "name", "left_anti"), f"{folder}/next-{steps}")
    found = (spark.read.schema("name string, steps bigint").parquet(reached) if steps
             else spark.createDataFrame([], "name string, steps bigint"))
    return (tables.withColumn("name", F.concat_ws(".", "table_catalog", "table_schema", "table_name"))
            .join(reads, "name", "left").join(found, "name", "left")
            .select("table_catalog", "table_schema", "table_name", F.col("detail.size_in_bytes").alias("size_in_bytes"),
                    F.coalesce("n_reads", F.lit(0).cast("bigint")).alias("n_reads"), "last_read", F.col("steps").alias("steps_to_read")))


def warehouse_lineage(access: DataFrame, params: CollectionParams) -> DataFrame:
    """Which object feeds which, from what each statement in the window read and wrote.

    A statement links each object that it read to each other object that it wrote, once per pair.
    """
    def names(column: str) -> Column:
        objects = F.from_json(F.col(column), "array<struct<objectName:string>>")
        return F.array_distinct(F.filter(objects["objectName"], lambda n: n.isNotNull()))

    statements = (access.filter(params.in_window(F.col("query_start_time")))
                  .select("query_id", "user_name", "query_start_time", "base_objects_accessed", "objects_modified").dropDuplicates(["query_id"]))
    return (statements.select("user_name", "query_start_time", names("objects_modified").alias("written"),
                              F.explode(names("base_objects_accessed")).alias("source_name"))
            .select("*", F.explode("written").alias("target_name")).filter("source_name <> target_name")
            .groupBy("source_name", "target_name")
            .agg(F.count("*").alias("n_statements"), F.countDistinct("user_name").alias("n_users"),
                 F.min("query_start_time").alias("first_seen"), F.max("query_start_time").alias("last_seen")))
