"""Streaming queries: final results, and restarts that neither repeat nor miss rows."""

import shutil

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, duck_rows
from tradelens.plans.reports import TRANSACTIONS_PER_FLOW_YEAR_SQL
from tradelens.streaming import aggregates as S
from tradelens.streaming import queries as SQ

CASES = [
    (SQ.stream_flow_year_counts, SQ.STREAM_FLOW_YEAR_COUNTS_SQL),
    (SQ.stream_average_value_per_year, SQ.STREAM_AVERAGE_VALUE_PER_YEAR_SQL),
    (SQ.stream_daily_load_counts, SQ.STREAM_DAILY_LOAD_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_final_result(spark, odd, scratch, query, sql):
    assert_matches_sql(query(spark, odd, f"{scratch}/work"), sql, odd)


def test_stream_restart_counts_each_row_once(spark, odd, scratch):
    """Parts arrive in three waves with a stop after each; the final counts are exact."""
    records = spark.read.parquet(f"{odd}/trade_records.parquet")
    staged = f"{scratch}/staged"
    records.repartition(6).write.parquet(staged)
    parts = sorted(p for p in __import__("os").listdir(staged) if p.endswith(".parquet"))
    landing = f"{scratch}/landing/trade_records.parquet"
    __import__("os").makedirs(landing)
    work = f"{scratch}/work"
    for wave in (parts[:2], parts[2:4], parts[4:], []):
        for p in wave:
            shutil.copy(f"{staged}/{p}", f"{landing}/{p}")
        updates = S.flow_year_count_updates(S.read_table_stream(spark, f"{scratch}/landing", "trade_records", 1))
        S.run_to_changelog(updates, f"{work}/checkpoint", f"{work}/changelog")
    result = S.read_changelog(spark, f"{work}/changelog", ["flow", "year"])
    assert_same_rows([tuple(r) for r in result.collect()], duck_rows(TRANSACTIONS_PER_FLOW_YEAR_SQL, odd))
