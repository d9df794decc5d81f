"""Work on trees and cells is spread over more tasks the more rows there are,
and moves the rows once."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sylvan.operators import treelist as tl
from sylvan.plans import inventory, treelists, trees
from sylvan.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def task_count(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().count()


@pytest.fixture
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 20)


@pytest.fixture
def raw_trees(spark):
    return spark.range(1000).selectExpr(
        "id AS tree_id", "'G1' AS GRID", "CAST(id % 200 AS STRING) AS HEXID", "'sw' AS SPECIES",
        "CAST(10 + id % 7 AS DOUBLE) AS HEIGHT", "20.0D AS DBH")


def test_trees_get_more_tasks_with_more_rows(few_rows_a_task, raw_trees):
    assert tables.tasks_for(raw_trees) == 50
    assert task_count(tables.clean_trees(raw_trees)) > 30


def test_copies_of_trees_are_dropped_without_a_sort(raw_trees):
    unique = tables.unique_trees(raw_trees.union(raw_trees))
    assert unique.count() == 1000
    assert "Sort" not in plan(unique)


def test_reconciliation_reads_the_stored_trees(spark, sf0001, few_rows_a_task):
    observed = inventory.reconcile_tables(spark, sf0001)["observed"]
    assert "tree_records" not in plan(observed)
    assert task_count(observed) > 8


def test_top_fraction_has_more_tasks_with_more_rows(spark, few_rows_a_task, sf0001):
    assert task_count(trees.top_fraction_mean(spark, sf0001)) > 8


def test_classes_are_counted_where_the_trees_are(few_rows_a_task, raw_trees):
    summary = tl.height_class_summary(tl.assign_species_group(raw_trees))
    assert plan(summary).count("Exchange hashpartitioning") == 1
    assert task_count(summary) > 30


@pytest.mark.parametrize("job", [treelists.live_stem_density, treelists.choose_treelist])
def test_each_tree_list_moves_once(spark, sf0001, few_rows_a_task, job):
    out = job(spark, sf0001)
    assert plan(out).count("Exchange hashpartitioning") == 2
    assert task_count(out) > 8


def test_stems_are_reconciled_in_as_many_tasks(spark, sf0001, few_rows_a_task):
    assert "Exchange hashpartitioning(HEXID#" in plan(treelists.reconcile_stems(spark, sf0001))
    assert plan(treelists.reconcile_stems(spark, sf0001)).count("REPARTITION_BY_NUM") == 2


@pytest.mark.parametrize("job", [treelists.reconcile_stems, treelists.rescale_diameters, treelists.group_lorey_height])
def test_measures_join_lists_where_they_lie(spark, sf0001, few_rows_a_task, job):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan(job(spark, sf0001)).count("Exchange hashpartitioning") == 3  # trees, listed trees and metrics
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stored_rows_stay_with_their_hex(spark, raw_trees):
    stored = tables.stored_by_hex(raw_trees, "trees", 8)
    assert "Exchange" not in plan(stored.groupBy("HEXID").count())
    assert sorted(stored.collect()) == sorted(raw_trees.collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("sylvan_")]


@pytest.mark.parametrize("job", [inventory.reconcile_treelists])
def test_finished_inventory_reads_no_tree_again(spark, sf0001, job):
    assert "tree_records" not in plan(job(spark, sf0001))
