from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

from footfall.llm import queries, sql

REPORTS = (
    queries.secret_scan,
    queries.bpe_round_trip,
    queries.quality_scores,
    queries.nearest_neighbours,
    queries.quality_verdicts,
    queries.near_duplicates,
    queries.license_scan,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.source_mix,
    queries.jaccard_groups,
)


def test_reports_return_no_rows_for_empty_tables(spark, shop, tmp_path):
    for table_name in ("documents", "labels", "embeddings"):
        empty_table = pq.read_schema(f"{shop}/{table_name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table_name}.parquet")
    with ThreadPoolExecutor(len(REPORTS)) as pool:
        results = pool.map(
            lambda query: query(spark.newSession(), str(tmp_path)).collect(), REPORTS
        )
        assert list(results) == [[]] * len(REPORTS)
