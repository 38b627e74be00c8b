"""Query tests on a small synthetic filing history, with hand-computed expected rows."""

from datetime import date

import pytest

from stakebook.plans.holdings.amendments import effective_filings
from stakebook.plans.holdings.changes import (
    holding_spells,
    position_changes,
    restatement_differences,
    security_flows,
)
from stakebook.plans.holdings.confidential import withheld_holdings
from stakebook.plans.holdings.ownership import ownership_known_at_month_end
from stakebook.plans.holdings.performance import portfolio_performance
from stakebook.plans.holdings.positions import effective_positions
from stakebook.plans.ingest.bookkeeping import delivery_inventory
from stakebook.plans.managers.profiles import filing_timeliness
from tests.support.building import write_dataset
from tests.support.comparing import assert_rows_equal, run_queries_concurrently

ANN, BOB = "0000000001", "0000000002"
Q3 = date(2022, 9, 30)
Q4 = date(2022, 12, 31)
Q1 = date(2023, 3, 31)

# Accession number -> (manager CIK, report period, filing date, amendment type, holdings as (cusip, shares, value)).
# Ann restates Q3 and later adds holdings to it. Bob skips Q4. Values filed in 2022 are in thousands of dollars.
FILING_HISTORY = {
    "a1": (ANN, Q3, "2022-11-10", None, [("X", 100, 1), ("Y", 50, 2)]),
    "a2": (
        ANN,
        Q3,
        "2022-12-05",
        "RESTATEMENT",
        [("X", 70, 1), ("x", 50, 1), ("Z", 10, 3)],
    ),
    "a3": (ANN, Q3, "2023-01-03", "NEW HOLDINGS", [("X", 30, 500), ("W", 5, 40)]),
    "a4": (ANN, Q4, "2023-02-14", None, [("X", 200, 4000), ("Z", 4, 900), ("V", 1, 7)]),
    "a5": (ANN, Q1, "2023-05-16", None, [("X", 200, 5000)]),
    "b1": (BOB, Q3, "2022-11-20", None, [("X", 10, 1)]),
    "b2": (BOB, Q1, "2023-04-10", None, [("X", 20, 600)]),
}

EXPECTED_RESULTS = {
    effective_filings: [
        ("a1", ANN, Q3, date(2022, 11, 10), 1, "superseded"),
        ("a2", ANN, Q3, date(2022, 12, 5), 2, "base"),
        ("a3", ANN, Q3, date(2023, 1, 3), 3, "addition"),
        ("a4", ANN, Q4, date(2023, 2, 14), 1, "base"),
        ("a5", ANN, Q1, date(2023, 5, 16), 1, "base"),
        ("b1", BOB, Q3, date(2022, 11, 20), 1, "base"),
        ("b2", BOB, Q1, date(2023, 4, 10), 1, "base"),
    ],
    effective_positions: [
        (ANN, Q3, "W", "SH", "", 5, 40, 1),
        (ANN, Q3, "X", "SH", "", 150, 2500, 3),
        (ANN, Q3, "Z", "SH", "", 10, 3000, 1),
        (ANN, Q4, "V", "SH", "", 1, 7, 1),
        (ANN, Q4, "X", "SH", "", 200, 4000, 1),
        (ANN, Q4, "Z", "SH", "", 4, 900, 1),
        (ANN, Q1, "X", "SH", "", 200, 5000, 1),
        (BOB, Q3, "X", "SH", "", 10, 1000, 1),
        (BOB, Q1, "X", "SH", "", 20, 600, 1),
    ],
    position_changes: [
        (ANN, Q4, "V", "SH", "", 0, 1, 1, 0, 7, "new"),
        (ANN, Q4, "W", "SH", "", 5, 0, -5, 40, 0, "closed"),
        (ANN, Q4, "X", "SH", "", 150, 200, 50, 2500, 4000, "increased"),
        (ANN, Q4, "Z", "SH", "", 10, 4, -6, 3000, 900, "decreased"),
        (ANN, Q1, "V", "SH", "", 1, 0, -1, 7, 0, "closed"),
        (ANN, Q1, "X", "SH", "", 200, 200, 0, 4000, 5000, "unchanged"),
        (ANN, Q1, "Z", "SH", "", 4, 0, -4, 900, 0, "closed"),
    ],
    security_flows: [
        ("V", Q4, 1, 1, 7, 1, 0, 0, 0, 1),
        ("V", Q1, 0, 0, 0, 0, 1, 0, 0, -1),
        ("W", Q3, 1, 5, 40, 0, 0, 0, 0, 0),
        ("W", Q4, 0, 0, 0, 0, 1, 0, 0, -5),
        ("X", Q3, 2, 160, 3500, 0, 0, 0, 0, 0),
        ("X", Q4, 1, 200, 4000, 0, 0, 1, 0, 50),
        ("X", Q1, 2, 220, 5600, 0, 0, 0, 0, 0),
        ("Z", Q3, 1, 10, 3000, 0, 0, 0, 0, 0),
        ("Z", Q4, 1, 4, 900, 0, 0, 0, 1, -6),
        ("Z", Q1, 0, 0, 0, 0, 1, 0, 0, -4),
    ],
    holding_spells: [
        (ANN, "V", Q4, Q4, 1, 1, Q4, True),
        (ANN, "W", Q3, Q3, 1, 5, Q3, True),
        (ANN, "X", Q3, Q1, 3, 200, Q4, False),
        (ANN, "Z", Q3, Q4, 2, 10, Q3, True),
        (BOB, "X", Q3, Q3, 1, 10, Q3, False),
        (BOB, "X", Q1, Q1, 1, 20, Q1, False),
    ],
    restatement_differences: [
        ("a2", "X", "SH", "", ANN, Q3, "changed", 100, 120, 1000, 2000),
        ("a2", "Y", "SH", "", ANN, Q3, "removed", 50, None, 2000, None),
        ("a2", "Z", "SH", "", ANN, Q3, "added", None, 10, None, 3000),
    ],
    ownership_known_at_month_end: [
        (date(2022, 11, 30), "X", 2, 110, 2000, Q3, Q3),
        (date(2022, 11, 30), "Y", 1, 50, 2000, Q3, Q3),
        (date(2022, 12, 31), "X", 2, 130, 3000, Q3, Q3),
        (date(2022, 12, 31), "Z", 1, 10, 3000, Q3, Q3),
        (date(2023, 1, 31), "W", 1, 5, 40, Q3, Q3),
        (date(2023, 1, 31), "X", 2, 160, 3500, Q3, Q3),
        (date(2023, 1, 31), "Z", 1, 10, 3000, Q3, Q3),
        *(
            (as_of, *row)
            for as_of in (date(2023, 2, 28), date(2023, 3, 31))
            for row in [
                ("V", 1, 1, 7, Q4, Q4),
                ("X", 2, 210, 5000, Q3, Q4),
                ("Z", 1, 4, 900, Q4, Q4),
            ]
        ),
        (date(2023, 4, 30), "V", 1, 1, 7, Q4, Q4),
        (date(2023, 4, 30), "X", 2, 220, 4600, Q4, Q1),
        (date(2023, 4, 30), "Z", 1, 4, 900, Q4, Q4),
        *(
            (
                date(2023 + month // 12, month % 12 + 1, 1) - date.resolution,
                "X",
                2,
                220,
                5600,
                Q1,
                Q1,
            )
            for month in range(5, 25)
        ),
    ],
    withheld_holdings: [
        (ANN, Q3, "a1", date(2022, 11, 10), 1, date(2023, 1, 3), 54, 2, 540),
        (BOB, Q1, "b2", date(2023, 4, 10), 0, None, None, 0, 0),
    ],
    filing_timeliness: [
        (Q3, 2, 1, 1, 46.0, 51),
        (Q4, 1, 0, 0, 45.0, 45),
        (Q1, 2, 1, 0, 28.0, 46),
    ],
    delivery_inventory: [
        ("table", "submission", 2, 7, 4),
        ("table", "coverpage", 2, 7, 4),
        ("table", "summarypage", 2, 7, 4),
        ("table", "infotable", 2, 13, 7),
        ("archive", "2022", 4, 15, 6),
        ("archive", "2023", 4, 19, 7),
        ("total", "", 8, 34, 7),
    ],
}


def write_history(folder, history: dict, withholding=(), disclosing=()) -> str:
    tables = {"submission": [], "coverpage": [], "summarypage": [], "infotable": []}
    for accession, (
        cik,
        period,
        filing_date,
        amendment_type,
        holdings,
    ) in history.items():
        filing = {"accession_number": accession, "zip_name": filing_date[:4]}
        submission_type = "13F-HR/A" if amendment_type else "13F-HR"
        tables["submission"].append(
            filing
            | {
                "cik": cik,
                "periodofreport": str(period),
                "filing_date": filing_date,
                "submissiontype": submission_type,
            }
        )
        tables["coverpage"].append(
            filing
            | {
                "amendmenttype": amendment_type,
                "confdeniedexpired": "NY"[accession in disclosing],
            }
        )
        tables["summarypage"].append(
            filing | {"isconfidentialomitted": "NY"[accession in withholding]}
        )
        for key, holding in enumerate(holdings):
            values = dict(
                zip(
                    ["infotable_sk", "cusip", "sshprnamt", "value"],
                    map(str, [key, *holding]),
                )
            )
            tables["infotable"].append(filing | values | {"sshprnamttype": "SH"})
    return write_dataset(folder, **tables)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = write_history(
        tmp_path_factory.mktemp("history"),
        FILING_HISTORY,
        withholding=["a1", "a2", "b2"],
        disclosing=["a3"],
    )
    return run_queries_concurrently(spark, EXPECTED_RESULTS, folder)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert_rows_equal(results[query].result().rows, EXPECTED_RESULTS[query])


def test_performance_uses_median_prices_and_compounds_quarterly_returns(
    spark, tmp_path
):
    # The median price of X is 10, 20 and 30 dollars, even though the third manager reports in the wrong unit.
    # Y has too few holders to be priced.
    price_by_period = {Q4: 10, Q1: 20, date(2023, 6, 30): 30}
    history = {}
    for period, price in price_by_period.items():
        portfolios = {
            "1": [("X", 1, price), ("Y", 1, 1)],
            "2": [("X", 2, 2 * price)],
            "3": [("X", 1, 1000 * price)],
        }
        history |= {
            f"{cik}-{price}": (cik, period, "2023-08-01", None, holdings)
            for cik, holdings in portfolios.items()
        }
    expected = [
        (ANN, Q4, 2, 1, 10.0, 20.0, 2.0, 2.0, 2.0),
        (ANN, Q1, 2, 1, 20.0, 30.0, 1.5, 1.5, 3.0),
    ]
    assert_rows_equal(
        portfolio_performance(spark, write_history(tmp_path, history)).where(
            f"cik = '{ANN}'"
        ),
        expected,
    )
