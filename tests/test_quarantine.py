"""Rows are refused for the first rule they break, and children go with their parents."""

import os

from lodestar.model import NORMALISED, load_order
from lodestar.operators.checks import model_column_rules
from lodestar.plans.quarantine import LOADED, OUTCOMES, load_judged, load_with_quarantine
from lodestar.session import new_work_dir
from lodestar.sources.tables import SNAPSHOT_TABLES, read_snapshot


def judged_plainly(tables):
    """Table name to outcomes, one table and one rule after the other."""
    loaded, counts = {}, {}
    for name in load_order(NORMALISED):
        table, passed, outcomes = NORMALISED[name], [], []
        for row in tables[name]:
            rules = model_column_rules(table)
            if any(rule == "not_null" and row[c] is None for c, rule, _ in rules):
                outcomes.append("null")
            elif any(rule == "max_length" and row[c] is not None and len(row[c]) > limit for c, rule, limit in rules):
                outcomes.append("too_long")
            elif any(row[c] is not None and row[c] not in loaded[parent] for c, parent in table.references.items()):
                outcomes.append("no_parent")
            else:
                passed.append(row)
        kept = [r for r in passed if not any(o["id"] < r["id"] and o[c] == r[c] for c in table.unique for o in passed)]
        outcomes += ["repeated"] * (len(passed) - len(kept)) + [LOADED] * len(kept)
        loaded[name] = {r["id"] for r in kept}
        counts |= {(SNAPSHOT_TABLES[name], o): outcomes.count(o) for o in OUTCOMES}
    return counts


def test_counts_equal_a_plain_check(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = {name: table.collect() for name, table in read_snapshot(spark, folder).items()}
    found = load_with_quarantine(spark, folder).collect()
    assert len(found) == 45
    assert {(r.table_name, r.outcome): r.n_rows for r in found} == judged_plainly(rows)


def test_refused_parents_take_their_children_and_loading_again_refuses_none(spark, sf_small):
    tables = read_snapshot(spark, sf_small)
    # Made up for the test: a repeated category, a sub-category below it, and a name that is too long.
    tables["category"] = spark.createDataFrame([(1, "A"), (2, "A"), (3, None), (4, "x" * 46)], tables["category"].schema)
    tables["subcategory"] = spark.createDataFrame([(1, "s", 1), (2, "t", 2), (3, "u", None), (4, "s", 3), (5, "s", 1)], tables["subcategory"].schema)
    written = load_judged(tables, new_work_dir(spark, "test"))
    outcome = {r.id: r.outcome for r in written["category"].collect()}
    assert outcome == {1: LOADED, 2: "repeated", 3: "null", 4: "too_long"}
    assert {r.id: r.outcome for r in written["subcategory"].collect()} == {1: LOADED, 2: "no_parent", 3: LOADED, 4: "no_parent", 5: "repeated"}
    for name, table in tables.items():
        assert written[name].drop("outcome").exceptAll(table).isEmpty() and written[name].count() == table.count()
    loaded = {name: table.where("outcome = 'loaded'").drop("outcome") for name, table in written.items()}
    again = load_judged(loaded, new_work_dir(spark, "test"))
    assert all(table.where("outcome != 'loaded'").isEmpty() for table in again.values())


def test_empty_tables_load(spark, sf_small):
    tables = {name: table.limit(0) for name, table in read_snapshot(spark, sf_small).items()}
    assert all(table.isEmpty() for table in load_judged(tables, new_work_dir(spark, "test")).values())
