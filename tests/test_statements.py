"""Every registered query must run on the supplied, messy and empty datasets and match its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sidewise.operators.scratch import scratch_scope
from sidewise.registry import discover_queries
from sidewise.statements import list_statement_files
from tests.support import assert_matches_statement

QUERIES = discover_queries()

# Linear systems that span multiple events are solved to a looser tolerance.
TOLERANCES = {"ratings_pooled": 1e-4, "season_ratings": 1e-4}


def pytest_generate_tests(metafunc):
    metafunc.parametrize(
        "tables", [*metafunc.config.getoption("scales").split(","), "messy", "empty"]
    )
    metafunc.parametrize("name", QUERIES)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, messy_dir, empty_dir):
    """Yield a future per selected test, run concurrently because a query on small tables leaves most cores idle."""

    def check_query(tables, name):
        data_dir = {"messy": messy_dir, "empty": empty_dir}.get(
            tables, str(data_root / tables)
        )
        with scratch_scope():
            result = QUERIES[name](spark, data_dir)
            if name in list_statement_files():
                assert_matches_statement(
                    result, name, data_dir, TOLERANCES.get(name, 1e-6)
                )
            else:
                assert result.toArrow().num_rows or tables == "empty"

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(check_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


def test_query(request, outcomes, tables, name):
    outcomes[request.node.name].result()
