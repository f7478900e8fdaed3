"""The stay feed as a stream: discharges carried to admissions, and bed occupancy per care level.

Statements must take effect in the order they ran (``changed_at``, then
``statement_id``), whatever order they arrive in, so a late statement can
change what every later statement did.  A statement's position is the
earliest ``changed_at`` among its rows.

The job never rewrites the stored tables.  It keeps **changes** to them, in folders
under its output folder, and puts them over the stored tables when they are read:

* the **settled** changes are those of all statements positioned before a horizon.  The
  horizon trails the latest position seen by an allowed lateness (30 days by default).
  Each time it moves, the newly settled changes become a link of a chain; the older half
  of a long chain is merged into one link;
* the **current** changes are those of all statements after the horizon.

Each micro-batch

1. appends its changes (each ``change_id`` once, see ``sinks``) to a change log divided by
   day, and the earliest time of each of its statements to a statement index, in which it
   looks up those statements only;
2. takes the chain of the batch before it, as far as its horizons lie before every
   statement of this batch.  If rows arrive later than the allowed lateness, the chain
   gets shorter, down to the stored tables, so the result stays exact;
3. replays the log rows at or after that horizon with the batch replay
   (``operators.replay``), and writes the stays and discharges that they changed;
4. moves the horizon forward when it can, with changes read off the same replay.

So a batch replays and writes about as much as arrives within the allowed lateness,
whatever the size of the tables and the log.  A batch without new changes (only repeated
deliveries, or none) leaves everything as the batch before it did.  A batch run again after a failure
rewrites its own folders with the same rows, and a restart continues from the
checkpoint without applying a statement twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import ntz_literal
from ..model import PATIENT_BED, STAY_CHANGE
from ..operators.replay import apply_discharges, normalized_kind, overlay, replay_stays
from ..operators.validation import rows_with_keys
from ..session import work_dir
from ..sources.tables import read_table, stream_table
from .sinks import DAY, REMEMBERED, log_new_changes, read_sink, recent_copies_dropped, run_to_end, write_batch

def bed_occupancy(stays: DataFrame, bed: DataFrame) -> DataFrame:
    """Beds, open stays, occupied and free beds per care level; stays in unknown beds count nowhere."""
    open_per_bed = (stays.filter(F.col("end_date").isNull() & F.col("bed_id").isNotNull())
                    .groupBy("bed_id").agg(F.count(F.lit(1)).alias("_open")))
    return (bed.join(open_per_bed, "bed_id", "left")
            .groupBy("care_level")
            .agg(F.count(F.lit(1)).alias("beds"),
                 F.coalesce(F.sum("_open"), F.lit(0)).cast("long").alias("open_stays"),
                 F.count(F.when(F.col("_open") > 0, 1)).alias("occupied_beds"))
            .withColumn("free_beds", F.col("beds") - F.col("occupied_beds")))


INDEX = T.StructType([T.StructField("statement_id", T.LongType()), T.StructField("at", T.TimestampNTZType())])
LINK = T.StructType([T.StructField("horizon", T.TimestampNTZType()), T.StructField("folder", T.StringType())])
PROGRESS = T.StructType([
    T.StructField("latest_seen", T.TimestampNTZType()),  # latest changed_at logged so far
    T.StructField("base", T.ArrayType(LINK)),            # settled changes that this batch's current changes build on
    T.StructField("chain", T.ArrayType(LINK)),           # settled changes for the next batch
])

DEFAULT_LATENESS = dt.timedelta(days=30)
LONGEST_CHAIN = 16
STAYS, DISCHARGES = "stays", "discharges"
CHANGES = {STAYS: ("patient_bed_id", PATIENT_BED.schema),
           DISCHARGES: ("patient_id", T.StructType([T.StructField("patient_id", T.LongType()), T.StructField("discharge_date", T.TimestampNTZType())]))}


def valid_links(chain: list, earliest: dt.datetime | None) -> list:
    """The links whose horizon lies at or before ``earliest``, the first position that a new batch touches.

    Every link was valid for all batches after it when the next one was added, so only
    the new batch can break one, and with it all later links.
    """
    return [link for link in chain if earliest is None or link["horizon"] <= earliest]


def merged_changes(spark: SparkSession, out_dir: str, chain: list, kind: str) -> DataFrame:
    """The settled changes of a chain, the latest for each key."""
    key, schema = CHANGES[kind]
    links = spark.createDataFrame([], schema).withColumn("_at", F.lit(-1))
    for at, link in enumerate(chain):
        links = links.unionByName(spark.read.schema(schema).parquet(f"{out_dir}/settled/{link['folder']}/{kind}").withColumn("_at", F.lit(at)))
    others = [c for c in schema.names if c != key]
    last = links.groupBy(key).agg(F.max(F.struct("_at", *others)).alias("_last"))
    return last.select(key, *(F.col(f"_last.{c}").alias(c) for c in others))


def run_stay_feed(spark: SparkSession, root: str, out_dir: str, max_files_per_trigger: int | None = None,
                  lateness: dt.timedelta = DEFAULT_LATENESS, kinds: tuple[str, ...] = (STAYS, DISCHARGES),
                  remembered: str = REMEMBERED) -> int:
    """Process the stay feed as a stream into changes under ``out_dir``; returns the last batch id.

    ``kinds`` says which changes to keep; without discharges the trigger is not evaluated.
    Stays are always kept, as every replay starts from them.
    """
    stored, bed = read_table(spark, root, "patient_bed"), read_table(spark, root, "bed")
    changes = recent_copies_dropped(stream_table(spark, root, "stay_change", max_files_per_trigger), remembered)
    last = {"batch": -1}

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = log_new_changes(batch, f"{out_dir}/log", batch_id)
        if new.isEmpty():
            return
        write_batch(new.groupBy("statement_id").agg(F.min("changed_at").alias("at")), f"{out_dir}/index", batch_id)
        index = read_sink(spark, f"{out_dir}/index", INDEX, through=batch_id)
        earliest = rows_with_keys(index, new.select("statement_id").distinct()).agg(F.min("at")).first()[0]
        before = read_progress(spark, out_dir, through=batch_id - 1)
        seen = [t for t in (new.agg(F.max("changed_at")).first()[0], before["latest_seen"]) if t is not None]
        base = valid_links(before["chain"], earliest)
        horizon = base[-1]["horizon"] if base else None

        log = read_sink(spark, f"{out_dir}/log", T.StructType([*STAY_CHANGE.schema.fields, T.StructField(DAY, T.DateType())]), through=batch_id)
        positions = index
        if horizon is not None:
            # Rows of unsettled statements are at or after the horizon; the index gives each statement's position.
            log = log.filter((F.col(DAY) >= F.lit(horizon.date())) & (F.col("changed_at") >= ntz_literal(horizon)))
            positions = index.join(log.select("statement_id").distinct(), "statement_id", "left_semi")
        positions = positions.groupBy("statement_id").agg(F.min("at").alias("_pos"))
        if horizon is not None:
            positions = positions.filter(F.col("_pos") >= ntz_literal(horizon))
        tail = (normalized_kind(log.drop(DAY).join(positions, "statement_id").withColumn("changed_at", F.col("_pos")))
                .drop("_pos").checkpoint(eager=True))

        start = overlay(stored, merged_changes(spark, out_dir, base, STAYS), "patient_bed_id") if base else stored
        result = replay_stays(tail, start, bed, prepared=True)
        found = {STAYS: result.changed_stays, DISCHARGES: result.discharges}
        for kind in kinds:
            write_batch(found[kind](), f"{out_dir}/current-{kind}", batch_id)

        chain, new_horizon = base, max(seen) - lateness if seen else None
        if new_horizon is not None and (horizon is None or new_horizon > horizon):
            for kind in kinds:
                found[kind](ntz_literal(new_horizon)).write.mode("overwrite").parquet(f"{out_dir}/settled/{batch_id}/{kind}")
            chain = [*base, {"horizon": new_horizon, "folder": str(batch_id)}]
        if len(chain) > LONGEST_CHAIN:
            older, folder = chain[:LONGEST_CHAIN // 2], f"{batch_id}-merged"
            for kind in kinds:
                merged_changes(spark, out_dir, older, kind).write.mode("overwrite").parquet(f"{out_dir}/settled/{folder}/{kind}")
            chain = [{"horizon": older[-1]["horizon"], "folder": folder}, *chain[len(older):]]
        links = [[(link["horizon"], link["folder"]) for link in links] for links in (base, chain)]
        write_batch(spark.createDataFrame([(max(seen, default=None), *links)], PROGRESS), f"{out_dir}/progress", batch_id)
        last["batch"] = batch_id

    run_to_end(changes.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")
    return last["batch"]


def read_progress(spark: SparkSession, out_dir: str, through: int | None = None) -> dict:
    """What the newest batch recorded, or the newest up to ``through``; empty before the first."""
    row = read_sink(spark, f"{out_dir}/progress", PROGRESS, through, keep_batch=True).orderBy(F.desc("batch_id")).first()
    return row.asDict(recursive=True) if row else {"latest_seen": None, "base": [], "chain": [], "batch_id": None}


def current_changes(spark: SparkSession, out_dir: str, kind: str) -> DataFrame:
    """All changes made by the statements streamed so far: the newest batch's over the settled ones."""
    progress, (key, schema) = read_progress(spark, out_dir), CHANGES[kind]
    settled = merged_changes(spark, out_dir, progress["base"], kind)
    if progress["batch_id"] is None:
        return settled
    return overlay(settled, spark.read.schema(schema).parquet(f"{out_dir}/current-{kind}/batch_id={progress['batch_id']}"), key)


def current_stays(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The stay table after the statements streamed so far."""
    return overlay(read_table(spark, root, "patient_bed"), current_changes(spark, out_dir, STAYS), "patient_bed_id")


def current_admissions(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The admission table after the statements streamed so far."""
    return apply_discharges(read_table(spark, root, "admission"), current_changes(spark, out_dir, DISCHARGES))


def stream_discharges(spark: SparkSession, root: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """The admission table after the streamed feed, equal to the batch replay of the whole feed."""
    out_dir = out_dir or work_dir(spark, "stream_discharges")
    run_stay_feed(spark, root, out_dir, max_files_per_trigger, lateness)
    return current_admissions(spark, root, out_dir)


def stream_bed_occupancy(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None,
                         lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Bed occupancy per care level after the streamed feed."""
    out_dir = out_dir or work_dir(spark, "stream_bed_occupancy")
    run_stay_feed(spark, root, out_dir, max_files_per_trigger, lateness, kinds=(STAYS,))
    return bed_occupancy(current_stays(spark, root, out_dir), read_table(spark, root, "bed"))
