"""Jobs that SQL can state return the rows of that SQL."""

from fleetlake.llm import jobs
from tests.compare import diff, duck_rows, spark_rows


def test_exact_copies_match_sql(spark, sf001):
    found = jobs.exact_copies(spark, sf001)
    got, want = spark_rows(found), duck_rows(sf001, jobs.EXACT_COPIES_SQL, found.columns)
    assert got == want, diff(got, want)
