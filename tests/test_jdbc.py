"""JDBC export against an embedded, in-process Derby database (no server)."""

from __future__ import annotations

import uuid

from helpers import assert_same_bag
from laborstats.sources import tables
from laborstats.sources.jdbc import read_jdbc, write_jdbc


def test_round_trip_keeps_rows_and_decimals(spark, small_dir):
    url = f"jdbc:derby:memory:laborstats{uuid.uuid4().hex[:8]};create=true"
    obs = tables.observations(spark, small_dir)
    # Spark binds NULL strings as CLOB for Derby, so the optional column is a CLOB there.
    ddl = ('CREATE TABLE {table} ("series_id" VARCHAR(64) NOT NULL, "year" INTEGER NOT NULL, '
           '"period" VARCHAR(8) NOT NULL, "value" DECIMAL(18,4) NOT NULL, "footnote_codes" CLOB)')
    write_jdbc(obs, url, "all_ces", batch_size=2000, create_ddl=ddl)
    back = read_jdbc(spark, url, "all_ces")
    assert back.columns == ["series_id", "year", "period", "value", "footnote_codes"]
    assert_same_bag(back, [tuple(r) for r in obs.collect()])
