"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import duckdb
import pandas as pd
import pytest

from raidlens.plans import queries as Q

CASES = [
    ("stored_report_scan", Q.STORED_REPORT_SCAN_SQL, ["report_code"]),
    ("store_status", Q.STORE_STATUS_SQL, ["guild_id"]),
    ("report_listing_scan", Q.REPORT_LISTING_SCAN_SQL, ["guild_id", "fetched_at", "page", "code"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,sql,keys", CASES)
def test_matches_reference_sql(spark, data_dir, sf, name, sql, keys):
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    for t in ("store_reports", "log_listing"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    ref = con.execute(sql).fetch_df()
    got = getattr(Q, name)(spark, folder).toPandas()
    assert sorted(got.columns) == sorted(ref.columns)
    cols = list(got.columns)
    ref = ref[cols].sort_values(keys).reset_index(drop=True)
    got = got[cols].sort_values(keys).reset_index(drop=True)
    assert len(got) == len(ref)
    for c in cols:
        a = [None if _missing(x) else x for x in got[c].tolist()]
        b = [None if _missing(x) else x for x in ref[c].tolist()]
        assert a == b, c


def _missing(x):
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False
