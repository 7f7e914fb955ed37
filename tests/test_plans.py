"""Physical plans: filters reach the scan, Python runs only where it must."""

from __future__ import annotations

from tractwise.plans import features, profiles, quality, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_county_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan(quality.region_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(geo_id2), StringStartsWith(geo_id2,61029)]" in text


def test_feature_table_runs_without_python(spark, sf001):
    text = plan(reports.profile_counties(features.features_from(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_feature_table_prunes_unused_tier_columns(spark, sf001):
    text = plan(features.features_from(spark, sf001).select("blockgroup", "pcat_10x1_mean"))
    assert "ReadSchema: struct<tractcode:bigint,pcat_10x1:int>" in text


def test_demographic_joins_reuse_the_area_partitioning(spark, sf001):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(profiles.demographic_profile(spark, sf001))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    exchanges = [line for line in text.splitlines() if "Exchange" in line]
    # One shuffle per extract, keyed by area; the four joins on the area add none.
    assert len(exchanges) == 5 and all("hashpartitioning(geo_id2" in line for line in exchanges)


def test_age_cells_are_checked_by_one_expression(spark, sf001):
    # One for the total and one for all the age cells, in place of one or two per cell.
    assert plan(profiles.age_sex_profile(spark, sf001)).count("RLIKE") == 2
