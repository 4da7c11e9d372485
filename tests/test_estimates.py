"""Validate approximate aggregations, similarity search and PCA against exact results."""

import math

import numpy as np
import pytest

from barwright.analytics import queries
from barwright.analytics.comovement import linked_groups, twins
from barwright.analytics.factor import factor_loadings
from barwright.analytics.series import MIN_RETURNS, log_returns
from barwright.analytics.sketches import QUANTILES
from barwright.registry import load_reference_sql, expand_sql
from barwright.sources.tables import read_table
from tests.compare import run_duckdb_query
from tests.rows import make_bar, raw_bars


def test_approx_quantiles_are_within_rank_tolerance(spark, market):
    returns_pdf = run_duckdb_query(market, load_reference_sql("log_returns"))
    returns_by_month = returns_pdf.groupby(
        returns_pdf.trade_date.map(lambda day: day.replace(day=1))
    ).log_return
    rows = queries.approx_return_quantiles(spark, market).collect()
    assert sorted(row.month_start for row in rows) == sorted(returns_by_month.groups)
    for row in rows:
        month_returns = returns_by_month.get_group(row.month_start).to_numpy()
        assert row.return_count == len(month_returns)
        for column, quantile in QUANTILES.items():
            ranks = (
                np.flatnonzero(
                    np.isclose(np.sort(month_returns), row[column], rtol=1e-12, atol=0)
                )
                + 1
            )
            assert (
                np.abs(ranks - quantile * len(month_returns)).min()
                <= 0.002 * len(month_returns) + 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, market):
    sql = """
        SELECT label, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, trade_date))
        FROM {{parsed_lines of vendor_quotes}},
             unnest([fetched_at::DATE::TEXT, strftime(fetched_at, '%Y-%m'), 'all']) t(label)
        WHERE trade_date IS NOT NULL
        GROUP BY label
    """
    exact_counts = {
        label: counts
        for label, *counts in run_duckdb_query(market, expand_sql(sql)).to_numpy()
    }
    rows = queries.approx_refetch_counts(spark, market).collect()
    assert sorted(row.period_label for row in rows) == sorted(exact_counts)
    for label, row_count, *estimates in rows:
        assert row_count == exact_counts[label][0]
        assert estimates == pytest.approx(exact_counts[label][1:], rel=0.05, abs=2)


def test_near_duplicate_pairs_have_full_precision_and_high_recall(spark, market):
    similarities = run_duckdb_query(
        market, load_reference_sql("return_similarities")
    ).to_numpy()
    expected = {
        (a, b): cosine for a, b, cosine in similarities if a < b and cosine >= 0.95
    }
    rows = queries.near_duplicate_ticker_pairs(spark, market).collect()
    actual = {(a, b): cosine for a, b, cosine in rows}
    assert rows and len(rows) == len(actual) >= len(expected) - math.ceil(
        0.05 * len(expected)
    )
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def assert_first_principal_component(result_df, market):
    returns_pdf = run_duckdb_query(market, load_reference_sql("log_returns"))
    matrix = returns_pdf.pivot(
        index="ticker", columns="trade_date", values="log_return"
    )
    matrix = matrix[
        (matrix.count(axis=1) >= MIN_RETURNS) & (matrix.nunique(axis=1) > 1)
    ]
    centered = matrix.sub(matrix.mean(axis=1), axis=0).fillna(0)
    loadings = centered @ np.linalg.svd(centered, full_matrices=False).Vh[0]
    loadings *= np.sign(loadings.sum())
    variance_ratios = loadings**2 / (centered**2).sum(axis=1)

    result_pdf = result_df.toPandas().set_index("ticker")
    assert result_pdf.loading.to_dict() == pytest.approx(loadings.to_dict(), abs=1e-8)
    assert result_pdf.explained_share.to_dict() == pytest.approx(
        variance_ratios.to_dict(), abs=1e-8
    )


def test_factor_loadings_match_svd(spark, market):
    assert_first_principal_component(
        queries.market_factor_loadings(spark, market), market
    )


def test_multi_pass_factor_loadings_match_svd(spark, odd_market):
    returns_df = log_returns(read_table(spark, odd_market, "raw_bars"))
    assert_first_principal_component(
        factor_loadings(returns_df, max_basis_cells=1000), odd_market
    )


@pytest.mark.parametrize("analysis", [twins, linked_groups, factor_loadings])
def test_constant_and_short_histories_are_excluded(spark, analysis):
    bars = [make_bar("FLAT", day_num) for day_num in range(1, 30)] + [
        make_bar("NEW", 1),
        make_bar("NEW", 2, 3.0),
    ]
    assert analysis(log_returns(raw_bars(spark, bars))).collect() == []
