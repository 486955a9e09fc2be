"""The cleaned store breaks no rule, and its report matches a plain row-by-row pass."""

import datetime as dt
import os

import pytest

from citaflow.plans import cleaning, quality
from citaflow.session import work_dir
from citaflow.sources.tables import read_tables


def plain_outcomes(db):
    """Outcomes by going through all rows of each table in turn."""
    broken = {(r.table_name, r.id) for r in quality.check_rows_of(db).collect()}
    moves, out = {}, set()
    for table in cleaning.LOAD_ORDER:
        moves[table], groups = {}, {}
        for row in map(lambda r: r.asDict(), db[table].collect()):
            bad = (table, row["id"]) in broken
            for _, column, parent in (k for k in quality.FOREIGN_KEYS if k[0] == table):
                if row[column] is not None:
                    bad = bad or row[column] not in moves[parent]
                    row[column] = moves[parent].get(row[column])
            if bad:
                out.add((table, row["id"], "quarantined", None))
                continue
            key = tuple(row[c] for c in quality.UNIQUE_KEYS.get(table, [["id"]])[0])
            groups.setdefault(key, []).append((row["updated_at"], row["id"]))
        for rows in groups.values():
            kept = max(rows)[1]
            for _, number in rows:
                moves[table][number] = kept
                if number != kept:
                    out.add((table, number, "merged", kept))
    return out


def findings(spark, folder):
    db = read_tables(spark, os.path.join(folder, "tables"))
    return [f.count() for f in (quality.check_rows_of(db), quality.duplicates_of(db), quality.orphans_of(db))]


def test_outcomes_match_a_plain_pass(spark, sf0001):
    db, folder = read_tables(spark, sf0001), work_dir(spark, "clean-test")
    found = [tuple(r) for r in cleaning.clean_store(db, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_outcomes(db)
    assert findings(spark, folder) == [0, 0, 0]


def test_repeated_ids_and_nulls(spark, data_root):
    db, folder = read_tables(spark, os.path.join(data_root, "odd")), work_dir(spark, "clean-odd")
    outcomes = cleaning.clean_store(db, folder).groupBy("table_name").count().collect()
    assert findings(spark, folder) == [0, 0, 0]
    gone = {r.table_name: r["count"] for r in outcomes}
    clean = read_tables(spark, os.path.join(folder, "tables"))
    for table in cleaning.LOAD_ORDER:
        assert clean[table].count() + gone.get(table, 0) == db[table].count()


@pytest.mark.parametrize("later", [1, 2])
def test_the_latest_row_of_an_id_stays(spark, later):
    rows = [(7, "old", dt.datetime(2026, 1, 1)), (7, "new", dt.datetime(2026, 1, later)), (8, "x", None)]
    single, others = cleaning.one_per_id(spark.createDataFrame(rows, "id long, name string, updated_at timestamp_ntz"))
    assert {r.id for r in single.collect()} == {7, 8} and [r.id for r in others.collect()] == [7]
    assert later == 1 or single.where("id = 7").first().name == "new"
