"""Forecast follow-ups, segment profiles and mixed deliveries against direct calculation."""

import datetime
import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import outlook, pending, shoppers
from tessera.plans.weekly import MODEL_FEATURES
from tessera.sources.mixed import UnknownFormatError, load_mixed
from tessera.sources.tables import WEEKLY_SCHEMA, read_table


def test_a_year_is_forecast_from_earlier_years_only(spark):
    days = [(market, datetime.date(year, month, 3)) for market in (1, 2) for year in range(2018, 2022) for month in range(1, 13)]
    rows = [(market, day, *[float(day.month)] * len(MODEL_FEATURES), float(1000 * (day.year - 2018) + day.month)) for market, day in days]
    schema = "market_id long, week_date date, " + ", ".join(f"{c} double" for c in MODEL_FEATURES) + ", refinance double"
    found = outlook.tested_years(spark.createDataFrame(rows, schema)).toPandas()
    assert sorted(found.test_year.unique()) == [2019, 2020, 2021] and len(found) == 72
    for r in found.itertuples():
        assert r.n_train == 24 * (r.test_year - 2018) and r.predicted <= 1000 * (r.test_year - 2019) + 12
    latest = outlook.tested_years(spark.createDataFrame(rows, schema), latest_only=True).toPandas()
    assert set(latest.test_year) == {2021}


def test_segment_profile_describes_each_cluster(spark):
    rows = spark.createDataFrame([(0, "a", 0, 1.0), (0, "b", 1, 3.0), (0, "b", 1, 5.0), (1, "b", 1, 9.0), (1, "a", 0, 1.0)],
                                 "cluster int, city string, le_city int, age double")
    found = {(r.cluster, r.feature): tuple(r)[2:] for r in shoppers.describe_segments(rows, ["city"], ["age"]).collect()}
    assert found == {(0, "city"): (3, pytest.approx(2 / 3), 0.6, "b"), (0, "age"): (3, 3.0, 3.8, None),
                     (1, "city"): (2, 0.5, 0.6, "a"), (1, "age"): (2, 5.0, 3.8, None)}


def test_pending_offers_follow_the_decided_ones(spark, small_dir):
    rows = pending.offer_features(spark, small_dir)
    found = pending.issue_probabilities(rows).toPandas()
    assert len(found) == rows.where("target is null").count() and found.issue_probability.between(0, 1).all()
    # Scored as pending, the decided offers show the law of the fit: their mean probability is the issued share.
    again = rows.where("target is not null").withColumns({"target": F.lit(None).cast("double"), "offer_id": -F.col("offer_id") - 1})
    decided = pending.issue_probabilities(rows.unionByName(again)).where("offer_id < 0").agg(F.avg("issue_probability")).first()[0]
    assert decided == pytest.approx(rows.agg(F.avg("target")).first()[0], abs=1e-5)
    alike = pending.issue_probabilities(rows.where("target is null or target = 1")).agg(F.min("issue_probability")).first()[0]
    assert alike == 1 and pending.issue_probabilities(rows.where("target is null")).where("issue_probability is not null").count() == 0


def test_mixed_deliveries_are_read_by_name(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "weekly_refinance").limit(300).cache()
    folder = f"{tmp_path}/delivered"
    turned = rows.select(*reversed(rows.columns))
    rows.write.option("header", "true").csv(folder)
    turned.write.mode("append").option("header", "true").csv(folder)
    turned.write.mode("append").json(folder)
    rows.write.mode("append").parquet(folder)
    found = load_mixed(spark, folder, WEEKLY_SCHEMA)
    counts = {r.source_format: r["count"] for r in found.groupBy("source_format").count().collect()}
    assert counts == {"csv": 600, "json": 300, "parquet": 300}
    for kind in counts:
        assert found.where(F.col("source_format") == kind).drop("source_format").distinct().exceptAll(rows.distinct()).count() == 0
    open(f"{folder}/notes.xlsx", "w").close()
    with pytest.raises(UnknownFormatError, match="notes.xlsx"):
        load_mixed(spark, folder, WEEKLY_SCHEMA)
