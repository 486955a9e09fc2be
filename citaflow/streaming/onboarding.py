"""Clinic onboarding triggered by staging-table changes.

The staging table's change files are read as a stream; each micro-batch
takes the latest version of every staged row it carries and onboards those
whose status is Ready, against the store plus every committed batch's added
rows.  A batch writes only the rows it adds and commits them with a marker.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.operators import onboarding as ob
from citaflow.plans.booking import BOOKING_AS_OF
from citaflow.plans.crm import ONBOARDING_TABLES, current_table
from citaflow.session import work_dir
from citaflow.sources import schemas
from citaflow.sources.crm import read_crm
from citaflow.sources.tables import read_table, read_tables, write_table
from citaflow.streaming.common import committed_versions, exists, table_stream, touch


def stage_changes(spark: SparkSession, data_dir: str, changes_dir: str, as_of: datetime) -> str:
    """Append the CRM sheets' new clinics as Ready staging rows (one change file)."""
    clinics, doctors = read_crm(spark, data_dir)
    known = ob.known_names(read_table(spark, data_dir, "clinic"))
    groups = ob.group_clinics(ob.unknown_rows(clinics, known), ob.unknown_rows(doctors, known))
    staged = ob.stage(spark.createDataFrame([], schemas.CLINIC_ONBOARDING), groups, as_of)
    write_table(staged, os.path.join(changes_dir, "clinic_onboarding"), mode="append")
    return changes_dir


def current_tables(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Store tables plus the rows every committed batch added.  Onboarding
    only inserts, so the state is a plain union of appended deltas."""
    db = read_tables(spark, data_dir)
    versions = committed_versions(spark, os.path.join(root, "state"))
    tables = {}
    for name in ONBOARDING_TABLES:
        base = current_table(spark, db, name)
        paths = [os.path.join(root, "state", f"v{v}", name) for v in versions]
        tables[name] = base.unionByName(spark.read.parquet(*paths).select(*base.columns)) if paths else base
    return tables


def run(spark: SparkSession, data_dir: str, changes_dir: str, root: str,
        as_of: datetime = BOOKING_AS_OF) -> str:
    """Consume staging changes; each batch onboards its Ready rows against
    the current tables and commits only the rows it added."""
    source = table_stream(spark, changes_dir, "clinic_onboarding", schemas.CLINIC_ONBOARDING)

    def sink(batch: DataFrame, batch_id: int) -> None:
        version = os.path.join(root, "state", f"v{batch_id}")
        if exists(spark, os.path.join(version, "_COMMITTED")):
            return
        db = read_tables(spark, data_dir).with_tables(**current_tables(spark, data_dir, root))
        # A clinic is onboarded once for a batch in which any version of it is ready.
        ready = (batch.where(F.col("onboarding_status") == ob.READY).groupBy("id")
                 .agg(F.max_by(F.struct(*batch.columns), "created_at").alias("r")).select("r.*"))
        added = ob.process(db, ready, as_of)
        outcome = added.pop("staging")
        for name in ONBOARDING_TABLES:
            added[name].write.mode("overwrite").parquet(os.path.join(version, name))
        outcome.write.mode("overwrite").parquet(os.path.join(root, "outcomes", f"batch={batch_id}"))
        touch(spark, os.path.join(version, "_COMMITTED"))

    query = (source.writeStream.foreachBatch(sink)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return root


def stream_onboarding(spark: SparkSession, data_dir: str, as_of: datetime = BOOKING_AS_OF) -> DataFrame:
    """Outcome per onboarded staging row after the stream consumed all changes."""
    root = work_dir(spark, "onboarding-stream")
    changes = stage_changes(spark, data_dir, os.path.join(root, "changes"), as_of)
    run(spark, data_dir, changes, root, as_of)
    return spark.read.parquet(os.path.join(root, "outcomes")).select(
        "id", "clinic_name", "onboarding_status", "clinic_id", "doctors_written", "questions_written",
        "error_message")
