"""Publish results of batch jobs: marts as tables, the enriched plays as a view, work lists as daily JSON snapshots.

Every build is written to a folder of its own under the shared folder, and the
session's name for it is then pointed there. Readers never see half a table,
and no row of an earlier build can remain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from earshot.plans.daily import write_json_snapshot
from earshot.session import fresh_dir, materialize


def publish_table(rows: DataFrame, name: str) -> DataFrame:
    """Build the gold table ``name`` anew and return it read back."""
    table = materialize(rows, f"gold-{name}")
    table.createOrReplaceTempView(name)
    return table


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Publish ``rows`` as the view ``name``; nothing is computed until it is read."""
    rows.createOrReplaceTempView(name)
    return rows


def with_snapshot(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as today's JSON snapshot (UTC) and return them."""
    stored = materialize(rows, name)
    write_json_snapshot(stored, f"{fresh_dir(rows.sparkSession, f'snapshot-{name}')}/dt={dt.datetime.now(dt.UTC):%Y-%m-%d}")
    return stored
