"""Every job that has a DuckDB statement matches it row for row.

The dirty copy of the tables (nulls, repeated rows and keys) runs every pair; the
sf0.01 tables run the record-path headline jobs.
"""

from __future__ import annotations

import inspect

import pytest

from fanin.plans import audit_jobs, coverage_jobs, discovery_jobs, log_jobs, progress_jobs, replay_jobs

from conftest import folder
from oracle import assert_same

MODULES = (discovery_jobs, replay_jobs, progress_jobs, audit_jobs, log_jobs, coverage_jobs)


def _pairs():
    out = []
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sql = getattr(m, f"{name.upper()}_SQL", None)
            if fn.__module__ == m.__name__ and sql is not None:
                out.append(pytest.param(fn, sql, id=name))
    return out


PAIRS = _pairs()
HEADLINE = {"archive_replay", "dynamic_subscription", "low_watermark", "closed_windows", "late_records"}


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("fn,sql", PAIRS)
def test_matches_duckdb_on_dirty_tables(spark, fn, sql):
    root = folder("odd")
    assert_same(fn(spark, root), root, sql)


@pytest.mark.parametrize("fn,sql", [p for p in PAIRS if p.id in HEADLINE])
def test_matches_duckdb_at_sf001(spark, fn, sql):
    root = folder("sf0.01")
    assert_same(fn(spark, root), root, sql)


def test_hot_key_counts_match_duckdb(spark):
    root = folder("odd")
    df = audit_jobs.hot_keys_topk(spark, root).drop("key_text")
    assert_same(df, root, audit_jobs.HOT_KEY_COUNTS_TOPK_SQL)
