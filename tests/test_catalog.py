"""Test that a load's target and ledger tables can be queried by name in SQL."""

import os
import time
import uuid

import pytest
from linktally.plans.loads import audit_target, load_named_table
from linktally.sources.keyed_tables import read_table
from tests.helpers import plan, make_story, collect_tuples


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex}"


def test_audit_before_and_after_a_reload(spark, tables, folder, database):
    def run_audit() -> list[tuple]:
        return sorted(
            collect_tuples(audit_target(spark, "audited_items", f"{database}.stories"))
        )

    source_path = (
        tables(
            site_items=[
                make_story(1, title="A  b"),
                make_story(2),
                make_story(3),
                make_story(4),
            ]
        )
        + "/site_items.parquet"
    )
    load_named_table(spark, source_path, f"{database}.stories", folder)
    changed_stories = [
        make_story(1, title=" A b "),
        make_story(2, score=9),
        make_story(3, dead=True),
        make_story(4, dead=False),
        make_story(5),
    ]
    tables(site_items=[*changed_stories, make_story(6), make_story(7, title="")])
    spark.read.parquet(source_path).createOrReplaceTempView("audited_items")

    states = [
        (1, "current", 1, 1),
        (2, "outdated", 1, 9),
        (3, "leftover", 1, None),
        (4, "outdated", 1, 1),
    ]
    assert run_audit() == [
        (*state, 4)
        for state in [*states, (5, "missing", None, 1), (6, "missing", None, 1)]
    ]
    load_named_table(spark, source_path, f"{database}.stories")
    assert [(state, total) for _, state, *_, total in run_audit()] == [
        (state, 5)
        for state in ("current", "current", "leftover", "current", "current", "current")
    ]
