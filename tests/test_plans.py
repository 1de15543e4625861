"""Physical plans of the jobs scale out: no row-at-a-time Python UDF, and any
exchange into a single partition only carries already-reduced data (an
aggregate, a bounded top-n or a small literal table), never a whole table."""

import pytest

from tessera.plans import houses, offers, shoppers, weekly

JOBS = [
    offers.offers_row_position, offers.offers_systematic_sample, offers.partner_offer_stats,
    offers.offers_describe_text, offers.offers_top_coverage_page, offers.offers_with_partner,
    offers.premium_box_stats, offers.nap_letter_values, offers.offers_fill_mode,
    weekly.weekly_interpolate, weekly.refinance_formatted_table, weekly.refinance_top_bottom,
    weekly.weekly_corr_matrix, weekly.weekly_rolling_mean, shoppers.income_ecdf, shoppers.age_density,
    shoppers.shopper_pair_grid, houses.house_price_fit_metrics,
]

REDUCED = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "Limit",
           "LocalTableScan", "Scan ExistingRDD", "Window")


def _plan_lines(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("\n")


def _single_partition_children(lines):
    out = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = next((lines[j] for j in range(i + 1, len(lines)) if lines[j].strip()), "")
            out.append(child)
    return out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_scales_out(spark, mid_dir, job):
    lines = _plan_lines(job(spark, mid_dir))
    text = "\n".join(lines)
    assert "BatchEvalPython" not in text
    for child in _single_partition_children(lines):
        assert any(k in child for k in REDUCED), child
        if "Window" in child:
            # A global window is allowed only over the per-bucket summary or a top-n page.
            assert "__bucket" in child or "rank" in child or "__b" in child, child
