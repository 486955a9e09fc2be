"""A store that satisfies its schema, out of merged regional exports.

Rows that break a rule or point at nothing are set aside with their reasons,
rows that repeat a unique key are merged into the latest one, and references
follow the row that stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.plans.quality import FOREIGN_KEYS, UNIQUE_KEYS, broken_rules
from citaflow.session import work_dir
from citaflow.sources.tables import Store, read_back, read_tables, write_table

# Every table comes after those it refers to.
LOAD_ORDER = ["clinic", "location", "chat_history", "patient", "clinic_branch", "clinic_working_hours", "doctor",
              "appointment"]


def judge(rows: DataFrame, table: str, moves: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with references moved to kept rows, and ``rules``: what each
    row breaks.  ``moves`` gives ``id`` and ``kept_id`` of all loadable rows
    of the tables before."""
    columns, rules = rows.columns, broken_rules(table, rows)
    judged = rows.withColumn("rules", rules)
    for _, column, parent in (key for key in FOREIGN_KEYS if key[0] == table):
        known = moves[parent].select(F.col("id").alias(column), F.col("kept_id").alias("_to"))
        dangling = F.col(column).isNotNull() & F.col("_to").isNull()
        judged = (judged.join(known, column, "left")
                  .withColumn("rules", F.when(dangling, F.array_append("rules", F.lit(f"fk:{column}")))
                              .otherwise(F.col("rules")))
                  .withColumn(column, F.coalesce("_to", column)).drop("_to"))
    return judged.select(*columns, "rules")


def one_per_id(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest row of each id, and the ids of the other rows.  Rows are
    only gathered for ids that repeat."""
    repeated = rows.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    whole = F.struct("updated_at", *(c for c in rows.columns if c != "updated_at"))
    latest = (rows.join(repeated, "id", "left_semi").groupBy("id").agg(F.max(whole).alias("row"))
              .select(*(F.col(f"row.{c}").alias(c) for c in rows.columns)))
    others = repeated.select("id", F.explode(F.sequence(F.lit(2), F.col("n")))).select("id")
    return rows.join(repeated, "id", "left_anti").unionByName(latest), others


def kept_rows(rows: DataFrame, keys: list[list[str]]) -> DataFrame:
    """``id`` and ``kept_id`` of every row: the latest row with an equal key,
    ties going to the larger id.  A table has one key besides its id at most."""
    if not keys:
        return rows.select("id", F.col("id").alias("kept_id"))
    (key,) = keys
    latest = rows.groupBy(*key).agg(F.max_by("id", F.struct("updated_at", "id")).alias("kept_id"),
                                    F.count("*").alias("n")).where("n > 1").drop("n")
    return rows.select("id", *key).join(latest, key, "left").select("id", F.coalesce("kept_id", "id").alias("kept_id"))


def clean_store(db: Store, folder: str) -> DataFrame:
    """Write the cleaned tables to ``folder``/tables and return one row per
    row that was merged or quarantined.

    ``folder``/quarantine/<table> holds the rows that can't be loaded with the
    rules they break.  Each table is settled and written before those that
    refer to it, so later joins only read short id tables.
    """
    report = None
    moves: dict[str, DataFrame] = {}
    for table in LOAD_ORDER:
        judged = read_back(judge(db[table], table, moves), os.path.join(folder, "judged", table))
        refused = judged.where(F.size("rules") > 0)
        write_table(refused, os.path.join(folder, "quarantine", table))
        single, others = one_per_id(judged.where(F.size("rules") == 0).drop("rules"))
        moves[table] = read_back(kept_rows(single, UNIQUE_KEYS.get(table, [])), os.path.join(folder, "kept", table))
        merged = moves[table].where("id <> kept_id")
        write_table(single.join(merged, "id", "left_anti").select(*db[table].columns),
                    os.path.join(folder, "tables", f"{table}.parquet"))
        outcomes = (refused.select("id", F.lit("quarantined").alias("outcome"), F.lit(None).cast("long").alias("kept_id"))
                    .unionByName(merged.unionByName(others.join(moves[table], "id"))
                                 .select("id", F.lit("merged").alias("outcome"), "kept_id"))
                    .select(F.lit(table).alias("table_name"), "id", "outcome", "kept_id"))
        report = outcomes if report is None else report.unionByName(outcomes)
    return read_back(report, os.path.join(folder, "outcomes"))


def load_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all tables of a data folder into a new one."""
    return clean_store(read_tables(spark, data_dir), work_dir(spark, "clean-store"))
