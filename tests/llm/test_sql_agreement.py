import pytest

from tests.support import assert_same_rows, run_sql
from tillcast.llm import jobs, jobs_sql

SQL_BY_JOB = {
    jobs.spelling_variants: jobs_sql.SPELLING_VARIANTS,
    jobs.infilling_round_trip: jobs_sql.INFILLING_DIGESTS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["corpus_dir", "medium_dir"])
def test_job_matches_reference_sql(request, folder, job, job_result):
    expected = run_sql(SQL_BY_JOB[job], request.getfixturevalue(folder))
    assert len(expected)
    assert_same_rows(job_result, expected)
