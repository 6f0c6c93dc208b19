"""Analytics over validated tables: exact queries match their reference SQL; the
sketch-based ones stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from relkit.plans import analytics as an
from tests.support import assert_same, duck

CASES = {
    "company_application_counts": (an.company_application_counts_job,
                                   an.COMPANY_APPLICATION_COUNTS_SQL),
    "top_companies_by_applications": (an.top_companies_by_applications_job,
                                      an.TOP_COMPANIES_BY_APPLICATIONS_SQL),
    "department_employment": (an.department_employment_job, an.DEPARTMENT_EMPLOYMENT_SQL),
    "graduate_application_counts": (an.graduate_application_counts_job,
                                    an.GRADUATE_APPLICATION_COUNTS_SQL),
    "graduates_with_employers": (an.graduates_with_employers_job, an.GRADUATES_WITH_EMPLOYERS_SQL),
    "application_details": (an.application_details_job, an.APPLICATION_DETAILS_SQL),
    "posting_applicants": (an.posting_applicants_job, an.POSTING_APPLICANTS_SQL),
    "same_period_peer_counts": (an.same_period_peer_counts_job, an.SAME_PERIOD_PEER_COUNTS_SQL),
    "sector_mean_salary": (an.sector_mean_salary_job, an.SECTOR_MEAN_SALARY_SQL),
    "province_mean_salary": (an.province_mean_salary_job, an.PROVINCE_MEAN_SALARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_analytics_match_sql(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_applicant_estimates_within_ten_percent(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = {r.company_id: r.applicants_estimate
           for r in an.approx_applicants_per_company_job(spark, base).collect()}
    want = dict(duck(base).execute(an.EXACT_APPLICANTS_PER_COMPANY_SQL).fetchall())
    assert set(got) == set(want)
    for company, exact in want.items():
        assert abs(got[company] - exact) <= 0.1 * exact, (company, got[company], exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sector_quantiles_hold_a_near_rank(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    salaries = defaultdict(list)
    for sector, salary in duck(base).execute(an.SECTOR_SALARIES_SQL).fetchall():
        salaries[sector].append(salary)
    rows = an.sector_salary_quantiles_job(spark, base).collect()
    assert {r.sector for r in rows} == set(salaries)
    for r in rows:
        values = sorted(salaries[r.sector])
        n = len(values)
        assert r.salaries == n
        for q, got in ((0.5, r.median), (0.9, r.p90)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r.sector, q, got)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n, (r.sector, q, got)
