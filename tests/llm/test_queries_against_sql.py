import duckdb
import pytest

from radiolog.llm import queries, sql
from tests.compare import assert_same_rows, to_arrow
from tests.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.similar_documents]
)
def test_query_matches_reference_sql_after_executor_loss(spark, sample_tables, query):
    data_dir = sample_tables / "sf0.001"
    result = query(spark, str(data_dir))
    simulate_executor_loss(spark)
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
        assert_same_rows(
            to_arrow(result), conn.sql(sql.read_sql(query.__name__)).to_arrow_table()
        )
