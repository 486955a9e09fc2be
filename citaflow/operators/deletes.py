"""Set-wise deletes that follow the store's foreign-key rules.

Deleting a row cascades to the children on cascade edges; a root is refused
(deleting nothing) when any row its cascade would delete is still
referenced through a restrict edge by a row that stays.  The closure is
computed by joins carrying the root id down the fixed key graph, one level
at a time, so many roots are handled in one pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (parent table, child table, child column) for ON DELETE CASCADE.
CASCADE = [
    ("clinic", "clinic_subscription", "clinic_id"),
    ("clinic", "clinic_branch", "clinic_id"),
    ("clinic", "clinic_evaluation_template", "clinic_id"),
    ("clinic", "clinic_working_hours", "clinic_id"),
    ("chat_history", "appointment", "chat_history_id"),
    ("doctor", "doctor_specialty", "doctor_id"),
    ("specialty", "doctor_specialty", "specialty_id"),
    ("appointment", "patient_billing", "appointment_id"),
    ("appointment", "evaluation_response", "appointment_id"),
    ("clinic_evaluation_template", "evaluation_question", "template_id"),
]
# (parent table, child table, child column) for ON DELETE RESTRICT.
RESTRICT = [
    ("location", "clinic_branch", "location_id"),
    ("clinic", "doctor", "clinic_id"),
    ("clinic", "appointment", "clinic_id"),
    ("patient", "appointment", "patient_id"),
    ("doctor", "appointment", "doctor_id"),
    ("evaluation_question", "evaluation_response", "question_id"),
]


def _closure(db, table: str, roots: DataFrame) -> dict[str, DataFrame]:
    """Rows each root would delete: table -> (id, root_id)."""
    closure = {table: roots.select("id", "root_id")}
    frontier = [table]
    while frontier:
        nxt = []
        for parent in frontier:
            for p, child, col in CASCADE:
                if p != parent or child not in db:
                    continue
                hit = db[child].join(closure[parent].withColumnRenamed("id", "_pid"),
                                     F.col(col) == F.col("_pid")).select("id", "root_id")
                closure[child] = closure[child].unionByName(hit) if child in closure else hit
                nxt.append(child)
        frontier = nxt
    return {t: df.distinct() for t, df in closure.items()}


def delete_rows(db, table: str, ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete ``ids`` (a frame with column id) from ``table`` with cascades.

    Returns one row per root (root_id, outcome 'deleted' or 'refused',
    blocking references, rows deleted per table) and the new tables of every
    table the deletes touched.
    """
    roots = ids.select(F.col("id"), F.col("id").alias("root_id")).distinct()
    closure = _closure(db, table, roots)
    blocks = []
    for parent, child, col in RESTRICT:
        if parent not in closure or child not in db:
            continue
        refs = db[child].join(closure[parent].withColumnRenamed("id", "_pid"), F.col(col) == F.col("_pid"))
        if child in closure:
            doomed = closure[child].withColumnRenamed("id", "_cid").withColumnRenamed("root_id", "_croot")
            refs = refs.join(doomed, (F.col("id") == F.col("_cid")) & (F.col("root_id") == F.col("_croot")),
                             "left_anti")
        blocks.append(refs.groupBy("root_id").agg(F.count(F.lit(1)).alias("n")))
    blocking = (reduce(DataFrame.unionByName, blocks).groupBy("root_id").agg(F.sum("n").alias("blocking"))
                if blocks else roots.select("root_id").withColumn("blocking", F.lit(0)).where(F.lit(False)))
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("root_id").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(t))
        for t, df in closure.items()])
    per_root = counts.groupBy("root_id").agg(F.map_from_entries(F.collect_list(F.struct("table_name", "n")))
                                             .alias("rows_deleted"))
    result = (roots.select("root_id").join(blocking, "root_id", "left").join(per_root, "root_id", "left")
              .select("root_id",
                      F.when(F.coalesce("blocking", F.lit(0)) == 0, "deleted").otherwise("refused").alias("outcome"),
                      F.coalesce("blocking", F.lit(0)).cast("bigint").alias("blocking"),
                      "rows_deleted"))
    allowed = result.where(F.col("outcome") == "deleted").select(F.col("root_id").alias("_ok"))
    tables = {}
    for t, df in closure.items():
        gone = df.join(allowed, df.root_id == allowed._ok).select(F.col("id").alias("_gone")).distinct()
        tables[t] = db[t].join(gone, F.col("id") == F.col("_gone"), "left_anti")
    return result, tables
