"""Replay of a feed of statements on bed stays, with the bed guard and the discharge trigger.

Statements run one at a time in the order of ``changed_at``, then
``statement_id``; a statement's inserts act before its updates.  The replay is
computed for the whole feed at once with joins, aggregates and running sums,
never by looping over statements:

* **Statement order.** Every change carries its statement's position, the
  pair ``(changed_at, statement_id)`` with ``changed_at`` the statement's
  earliest time; the stored table comes before every statement (NULL sorts
  first).
* **Guarded inserts.** A statement whose insert rows name any unknown (or
  NULL) bed is rejected whole.  Accepted rows get new stay ids numbered above
  the largest stored id, in statement order and then ``change_id``.
* **Updates.** An update row applies when its stay exists at that point: a
  stored stay, or one inserted by the same or an earlier statement.  It
  replaces the whole stay.  Each stay is then a chain of versions ordered by
  statement, phase (stored, inserted, updated) and ``change_id``; the last
  version is the final stay.
* **Discharge trigger.** After each update statement the trigger fires when
  a patient named by its applied rows has any stay with an end date.  The
  number of such stays per patient changes only when a version starts or is
  replaced, so it is a running sum of +1/-1 events per patient in statement order,
  evaluated where statements name the patient.  When a statement fires, every
  admission of each named patient takes the end date of that patient's applied
  row with the highest stay id (the highest ``change_id`` among rows for the
  same stay); the last firing statement per patient wins.

Every grouping is an aggregate with partial aggregation or a join on a key
that is unique on one side, and the ordered steps use the range-sliced
operators of ``ordering``, so a hot patient, bed or statement is never
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .changes import update_from
from .ordering import global_index, running_sum

STAY_COLUMNS = ("patient_bed_id", "bed_id", "patient_id", "start_date", "end_date")
ADMISSION_COLUMNS = ("admission_id", "patient_id", "admission_date", "discharge_date", "admission_type",
                     "discharge_type", "frequency_record")

# Order of versions within one statement: the stored row, then inserts, then updates.
STORED, INSERTED, UPDATED = 0, 1, 2


# A statement's position in execution order.
ORDER = ("changed_at", "statement_id")


class StayReplay:
    """Results of one replay.

    ``applied`` and ``chains`` are checkpointed and no larger than the feed.  Stored stays
    that no statement touches are read only for ``stays``, where they pass through one anti
    join.  The trigger's results need extra ordered passes, so they are computed on first
    use only.
    """

    def __init__(self, stored: DataFrame, inserts: DataFrame, applied: DataFrame, chains: DataFrame):
        self.inserts = inserts    # change_id, statement_id, changed_at, bed_id, patient_id, start_date, end_date, accepted, patient_bed_id
        self.applied = applied    # applied update rows: change_id, statement_id, changed_at, and the stay columns
        self._stored, self._chains = stored, chains
        self._trigger: tuple[DataFrame, DataFrame] | None = None

    def _trigger_results(self) -> tuple[DataFrame, DataFrame]:
        if self._trigger is None:
            self._trigger = _discharge_trigger(self._stored, self._chains, self.applied)
        return self._trigger

    @property
    def stays(self) -> DataFrame:
        """The final stay table: STAY_COLUMNS."""
        return overlay(self._stored, self.changed_stays(), "patient_bed_id")

    def changed_stays(self, before: Column | None = None) -> DataFrame:
        """Stays that were inserted or updated, as they are after all statements or those positioned before ``before``."""
        latest = F.max(F.struct(*ORDER, "phase", "change_id", *STAY_COLUMNS[1:])).alias("_v")
        return (_earlier(self._chains, before).groupBy("patient_bed_id").agg(latest).filter(F.col("_v.phase") != STORED)
                .select("patient_bed_id", *[F.col(f"_v.{c}").alias(c) for c in STAY_COLUMNS[1:]]))

    @property
    def firings(self) -> DataFrame:
        """statement_id, changed_at, patients, fired: update statements with applied rows."""
        return self._trigger_results()[0]

    def discharges(self, before: Column | None = None) -> DataFrame:
        """patient_id, discharge_date: the last value the trigger wrote per patient.

        Inserted ids and trigger decisions do not depend on later statements, so the
        state at an earlier position is read off this replay instead of replaying again.
        """
        last = F.max(F.struct(*ORDER, "_row.end_date")).alias("_last")
        return (_earlier(self._trigger_results()[1], before).groupBy("patient_id").agg(last)
                .select("patient_id", F.col("_last.end_date").alias("discharge_date")))


def _earlier(rows: DataFrame, before: Column | None) -> DataFrame:
    return rows if before is None else rows.filter(F.col("changed_at").isNull() | (F.col("changed_at") < before))


def overlay(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` with the rows of ``changes`` in place of those with the same key."""
    return table.join(changes.select(key), key, "left_anti").select(*changes.columns).unionByName(changes)


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per ``change_id`` (repeated deliveries are identical copies), with a normalized kind
    and ``changed_at`` set to its statement's earliest time.

    The result is checkpointed: every later step reads it, and it is cheaper to
    write it once than to repeat the de-duplicating shuffle for each of them.
    """
    changes = normalized_kind(feed.dropDuplicates(["change_id"]))
    statement_time = changes.groupBy("statement_id").agg(F.min("changed_at").alias("_stmt_at"))
    return (changes.join(statement_time, "statement_id")
            .withColumn("changed_at", F.col("_stmt_at")).drop("_stmt_at")
            .checkpoint(eager=True))


def guard_inserts(changes: DataFrame, bed: DataFrame, first_new_id: int) -> DataFrame:
    """Judge insert statements by their beds and number the accepted rows from ``first_new_id``."""
    inserts = changes.filter(F.col("change_kind") == "insert")
    known = bed.select("bed_id").filter(F.col("bed_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = (inserts.join(known, "bed_id", "left")
               .withColumn("_bad", F.col("_known").isNull().cast("int")))
    rejected = (flagged.groupBy("statement_id").agg(F.max("_bad").alias("_rejected"))
                .filter(F.col("_rejected") == 1).select("statement_id", F.lit(True).alias("_stmt_rejected")))
    judged = (flagged.join(rejected, "statement_id", "left")
              .withColumn("accepted", F.col("_stmt_rejected").isNull())
              .select("change_id", "statement_id", "changed_at", "bed_id", "patient_id", "start_date", "end_date",
                      "accepted"))
    numbered = global_index(judged.filter("accepted"), [*ORDER, "change_id"], "patient_bed_id", start=first_new_id)
    refused = judged.filter(~F.col("accepted")).withColumn("patient_bed_id", F.lit(None).cast("long"))
    return numbered.unionByName(refused)


def normalized_kind(feed: DataFrame) -> DataFrame:
    return feed.withColumn("change_kind", F.lower(F.trim("change_kind")))


def replay_stays(feed: DataFrame, stored: DataFrame, bed: DataFrame, prepared: bool = False) -> StayReplay:
    """Replay ``feed`` over the ``stored`` stays; see the module description for the rules.

    ``prepared=True`` says the feed already holds each change once, with its
    statement's time in ``changed_at`` and a normalized kind, and is
    checkpointed, as the streaming job's unsettled tail is; it is used as is.
    """
    changes = feed if prepared else distinct_changes(feed)
    stored = stored.select(*STAY_COLUMNS)

    top = stored.agg(F.max("patient_bed_id")).first()[0]
    inserts = guard_inserts(changes, bed, (top or 0) + 1).checkpoint(eager=True)
    accepted = inserts.filter("accepted")

    no_statement = [F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("statement_id"),
                    F.lit(STORED).alias("phase"), F.lit(None).cast("long").alias("change_id")]
    updates = changes.filter((F.col("change_kind") == "update") & F.col("patient_bed_id").isNotNull())
    named = stored.join(updates.select("patient_bed_id").distinct(), "patient_bed_id", "left_semi").select(*STAY_COLUMNS, *no_statement)
    first = (named.unionByName(accepted.select(*STAY_COLUMNS, *ORDER, F.lit(INSERTED).alias("phase"), "change_id"))
             .checkpoint(eager=True))

    position = F.struct(F.col("changed_at").alias("t"), F.col("statement_id").alias("s"))
    created = first.select("patient_bed_id", F.when(F.col("phase") == INSERTED, position).alias("_created"))
    applied = (updates.join(created, "patient_bed_id")
               .filter(F.col("_created").isNull() | (F.col("_created") <= position))
               .select("change_id", "statement_id", "changed_at", *STAY_COLUMNS).checkpoint(eager=True))
    chains = first.unionByName(applied.select(*STAY_COLUMNS, *ORDER, F.lit(UPDATED).alias("phase"), "change_id"))
    return StayReplay(stored, inserts, applied, chains)


def _discharge_trigger(stored: DataFrame, chains: DataFrame, applied: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per update statement whether it fired, and per fired statement and named patient the value written."""
    # Number the versions of named and new stays in stay order; a version's predecessor is the row numbered
    # one lower of the same stay.  Other stays have one version only and need no numbering.
    indexed = global_index(chains, ["patient_bed_id", *ORDER, "phase", "change_id"], "_g")
    previous = indexed.select((F.col("_g") + 1).alias("_g"), F.col("patient_bed_id").alias("_prev_stay"),
                              F.col("patient_id").alias("_prev_patient"), F.col("end_date").alias("_prev_end"))
    chained = indexed.join(previous, "_g", "left")
    closed = F.col("end_date").isNotNull() & F.col("patient_id").isNotNull()
    others = (stored.join(chains.select("patient_bed_id").distinct(), "patient_bed_id", "left_anti").filter(closed)
              .select("patient_id", F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("statement_id")))
    starts = (chains.filter(closed).select("patient_id", *ORDER).unionByName(others)
              .select("*", F.lit(1).alias("delta")))
    ends = (chained.filter((F.col("_prev_stay") == F.col("patient_bed_id")) & F.col("_prev_end").isNotNull()
                           & F.col("_prev_patient").isNotNull())
            .select(F.col("_prev_patient").alias("patient_id"), *ORDER, F.lit(-1).alias("delta")))
    named = applied.select(*ORDER, "patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    probes = named.select("patient_id", *ORDER, F.lit(0).alias("delta"))
    # Only patients named by some update can fire the trigger, so only their counts are kept.
    probed = named.select("patient_id").distinct()
    steps = (starts.unionByName(ends).join(probed, "patient_id", "left_semi").unionByName(probes)
             .groupBy("patient_id", *ORDER).agg(F.sum("delta").alias("delta")))
    closed_stays = running_sum(steps, ["patient_id"], list(ORDER), "delta", "closed_stays")

    judged = named.join(closed_stays.select("patient_id", *ORDER, "closed_stays"), ["patient_id", *ORDER])
    firings = (judged.groupBy(*ORDER)
               .agg(F.count(F.lit(1)).alias("patients"), F.max(F.col("closed_stays") > 0).alias("fired"))
               .select("statement_id", "changed_at", "patients", "fired"))

    value = F.max(F.struct("patient_bed_id", "change_id", "end_date")).alias("_row")
    written = (applied.filter(F.col("patient_id").isNotNull())
               .groupBy(*ORDER, "patient_id").agg(value)
               .join(firings.filter("fired").select(*ORDER), list(ORDER), "left_semi"))
    return firings, written


def apply_discharges(admission: DataFrame, discharges: DataFrame) -> DataFrame:
    """Admissions with ``discharge_date`` replaced for patients the trigger reached (NULL is a legal value)."""
    return update_from(admission.select(*ADMISSION_COLUMNS), discharges, ["patient_id"],
                       {"discharge_date": "discharge_date"})


def admissions_changed(firings: DataFrame, applied: DataFrame, admission: DataFrame) -> DataFrame:
    """Per update statement: admission rows of its named patients when it fired, else 0."""
    per_patient = admission.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_adm"))
    named = applied.select("statement_id", "patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    rewritten = (named.join(per_patient, "patient_id")
                 .groupBy("statement_id").agg(F.sum("_adm").cast("long").alias("_rows")))
    return (firings.join(rewritten, "statement_id", "left")
            .select("statement_id", "changed_at", "patients", "fired",
                    F.when(F.col("fired"), F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0))
                    .cast("long").alias("admissions_changed")))
