"""Small inputs with results worked out by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tractwise.functions.brackets import bracket_label
from tractwise.functions.stats import chi2_survival
from tractwise.functions.values import above
from tractwise.operators.aggregates import pearson
from tractwise.operators.joins import align_on_key, natural_join
from tractwise.plans.cohorts import cohort
from tractwise.plans.models import binary_metrics, confusion
from tractwise.plans.profiles import (age_sex_shares, clean_median_income, coarse_income_shares,
                                      join_demographics)
from tractwise.plans.quality import county_rows
from tractwise.plans.statistics import paired_chi_square
from tractwise.plans.tiers import rollup_tiers, tier_records
from tractwise.sources.survey import area_rows

from .helpers import extract

DESCRIPTION = {"geo_id2": "Id2", "hd01_vd01": "Estimate; Median income"}


def test_description_rows_and_exact_repeats_are_dropped(spark):
    rows = [DESCRIPTION, {"geo_id2": "480290001001", "hd01_vd01": "41250"}] * 2
    out = area_rows(extract(spark, rows, 1)).collect()
    assert [(r.blockgroup, r.hd01_vd01) for r in out] == [("480290001001", "41250")]


def test_conflicting_rows_drop_the_area(spark):
    rows = [{"geo_id2": "480290001001", "hd01_vd01": "1"},
            {"geo_id2": "480290001001", "hd01_vd01": "2"},
            {"geo_id2": "480290001002", "hd01_vd01": "3"}]
    assert [r.blockgroup for r in area_rows(extract(spark, rows, 1)).collect()] == ["480290001002"]


def test_median_income_decodes_top_code_and_keeps_leading_zeros(spark):
    rows = [DESCRIPTION,
            {"geo_id2": "480290001001", "hd01_vd01": "41250"},
            {"geo_id2": "480290001002", "hd01_vd01": "250,000+"},
            {"geo_id2": "480290002001", "hd01_vd01": "-"},
            {"geo_id2": "010014802901", "hd01_vd01": "28000"}]
    out = {r.blockgroup: r.income_median
           for r in clean_median_income(extract(spark, rows, 1)).collect()}
    assert out == {"480290001001": 41250, "480290001002": 250000, "010014802901": 28000}


def test_county_filter_matches_the_prefix_only(spark):
    rows = [{"geo_id2": k} for k in ("480290001001", "480290001002", "480290002001",
                                     "010014802901", "Id2")]
    assert county_rows(extract(spark, rows, 1), "48029").count() == 3
    with pytest.raises(ValueError):
        county_rows(extract(spark, rows, 1), "4802")


def test_bracket_labels(spark):
    df = spark.createDataFrame([("hd01_vd14", "Estimate; Total: - $100,000 to $124,999"),
                                ("hd01_vd03", "Estimate; Total: - $10,000 to $14,999"),
                                ("hd01_vd01", "Estimate; Total:"),
                                ("hd01_vd05", "no dollar amounts")], "c string, d string")
    out = [r[0] for r in df.select(bracket_label(F.col("c"), F.col("d"))).collect()]
    assert out == ["100k-124k", "10k-14k", "pop_tot", None]


def _income_row(key, total, brackets):
    row = {"geo_id2": key, "hd01_vd01": total}
    row.update({f"hd01_vd{i:02d}": v for i, v in zip(range(2, 18), brackets)})
    return row


def test_income_bins_and_household_threshold(spark):
    rows = [_income_row("000000000001", "160", ["10"] * 16),
            _income_row("000000000002", "99", ["10"] * 16),
            _income_row("000000000003", "100", [None] + ["10"] * 15),
            _income_row("000000000004", "200", ["x"] + ["10"] * 15)]
    out = {r.blockgroup: r for r in coarse_income_shares(extract(spark, rows, 17)).collect()}
    assert set(out) == {"000000000001", "000000000003"}
    first = out["000000000001"]
    assert [first[c] for c in first.__fields__[1:]] == pytest.approx(
        [0.1875, 0.0625, 0.1875, 0.1875, 0.375])
    assert out["000000000003"].income_0_19k_p is None
    assert out["000000000003"].income_20_24k_p == pytest.approx(0.1)


def test_age_bins_over_both_sexes_and_zero_total(spark):
    ones = {f"hd01_vd{n:02d}": "1" for n in list(range(3, 26)) + list(range(27, 50))}
    rows = [dict(geo_id2="000000000001", hd01_vd01="46", **ones),
            dict(geo_id2="000000000002", hd01_vd01="0",
                 **{k: "0" for k in ones}),
            dict(geo_id2="000000000003", hd01_vd01="10", hd01_vd03="1", hd01_vd05="2")]
    out = {r.blockgroup: r for r in age_sex_shares(extract(spark, rows, 49)).collect()}
    males = [out["000000000001"][f"male_{b}_p"] for b in ("0_19", "20_29", "30_44", "45_59",
                                                          "60_plus")]
    assert males == pytest.approx([5 / 46, 4 / 46, 3 / 46, 3 / 46, 8 / 46])
    assert out["000000000002"].male_0_19_p is None
    # NULL cells count as 0 in an age bin: 1 + NULL + 2 = 3.
    assert out["000000000003"].male_0_19_p == pytest.approx(0.3)


def test_tier_rollup_mean_and_interpolated_median(spark):
    recs = spark.createDataFrame([("b", t, t) for t in (1, 2, 4, 4)] + [("c", None, None)],
                                 "blockgroup string, pcat_all int, pcat_10x1 int")
    out = {r.blockgroup: r for r in rollup_tiers(recs).collect()}
    assert out["b"].pcat_10x1_mean == 2.75 and out["b"].pcat_10x1_median == 3.0
    assert out["c"].pcat_all_mean is None and out["c"].pcat_all_median is None


def test_threshold_labels_are_strict_and_null_is_zero(spark):
    df = spark.createDataFrame([(3.0,), (4.0,), (4.5,), (None,)], "m double")
    got = df.select(above("m", 4.0).alias("a"), above("m", 3.0).alias("b")).collect()
    assert [r.a for r in got] == [0, 0, 1, 0] and [r.b for r in got] == [0, 1, 1, 0]


def test_area_with_disagreeing_totals_is_dropped(spark):
    key = "000000000001"
    age = spark.createDataFrame([(key, *[0.1] * 10)], "blockgroup string, " + ", ".join(
        f"{s}_{b}_p double" for s in ("male", "female")
        for b in ("0_19", "20_29", "30_44", "45_59", "60_plus")))
    race = spark.createDataFrame([(key, 1, 1, 1, 1, 1, 500)], "blockgroup string, white bigint, "
                                 "african_american bigint, native_american bigint, asian bigint, "
                                 "hawaiian_pac_islander bigint, pop_tot bigint")
    income = spark.createDataFrame([(key, 40000)], "blockgroup string, income_median bigint")
    shares = spark.createDataFrame([(key, .2, .2, .2, .2, .2)], "blockgroup string, "
                                   "income_0_19k_p double, income_20_24k_p double, "
                                   "income_25_39k_p double, income_40_59k_p double, "
                                   "income_60k_plus_p double")
    eth_bad = spark.createDataFrame([(key, 501, 10)], "blockgroup string, pop_tot bigint, "
                                    "hispanic_latino bigint")
    eth_ok = spark.createDataFrame([(key, 500, 10)], "blockgroup string, pop_tot bigint, "
                                   "hispanic_latino bigint")
    assert join_demographics(age, race, income, shares, eth_bad).count() == 0
    assert join_demographics(age, race, income, shares, eth_ok).count() == 1


def test_tract_rows_multiply_across_crosswalk_shapes_and_tiers(spark):
    # Made-up map-service answer for the test.
    body = '{"rows": [{"tract": 1000001, "blockgroup": 10000011}, ' \
           '{"tract": 1000001, "blockgroup": 10000012}]}'
    responses = spark.createDataFrame(
        [(1, "00001", 0, "2018-05-01 00:00:00", body)],
        "response_id bigint, county string, page_no int, fetched_at string, body string"
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    shapes = spark.createDataFrame([("00001000001", p, 10, None) for p in (1, 2, 3)],
                                   "geoid string, shape_part int, aland bigint, awater bigint")
    tiers = spark.createDataFrame([(1000001, 3, 2)], "tractcode bigint, pcat_all int, pcat_10x1 int")
    out = tier_records(responses, shapes, tiers).collect()
    assert len(out) == 6
    assert {r.blockgroup for r in out} == {"000010000011", "000010000012"}


def test_alignment_keeps_every_key_once(spark):
    a = spark.createDataFrame([("a", 1), ("b", 2)], "k string, x int")
    c = spark.createDataFrame([("c", 3), ("b", 4)], "k string, y int")
    out = {r.k: (r.x, r.y) for r in align_on_key({"t1": a, "t2": c}, "k").collect()}
    assert out == {"a": (1, None), "b": (2, 4), "c": (None, 3)}


def test_natural_join_refuses_a_cross_product(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1,)], "y int")
    with pytest.raises(ValueError):
        natural_join(a, b)


FEATURE_SCHEMA = ("blockgroup string, income_median bigint, hispanic_latino_p double, "
                  "white_p double, pcat_10x1_mean double")


def test_cohort_drops_rows_with_any_null(spark):
    df = spark.createDataFrame([("1", 20000, 0.9, None, 2.0), ("2", 20000, 0.9, 0.1, 2.0)],
                               FEATURE_SCHEMA)
    assert [r.blockgroup for r in cohort(df, "low_income_hispanic").collect()] == ["2"]


def test_constant_feature_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    n, r = pearson("x", "y")
    row = df.agg(n.alias("n"), r.alias("r")).first()
    assert row.n == 3 and row.r is None


def test_paired_chi_square_matches_the_worked_example(spark):
    observed = [(f"o{i}", 20000, 0.9, 0.1, float(v)) for i, v in enumerate((2, 3, 4))]
    expected = [(f"e{i}", 60000, 0.9, 0.1, float(v)) for i, v in enumerate((4, 5, 4))]
    df = spark.createDataFrame(observed + expected, FEATURE_SCHEMA)
    row = paired_chi_square(df, "low_income_hispanic", "upper_income_hispanic", "tier", 73).first()
    assert (row.n_pairs, row.dof) == (3, 2)
    assert row.statistic == pytest.approx(1.8) and row.p_value == pytest.approx(0.406570, abs=1e-6)
    zero = [(f"e{i}", 60000, 0.9, 0.1, float(v)) for i, v in enumerate((0, 1, 1))]
    row = paired_chi_square(spark.createDataFrame(observed + zero, FEATURE_SCHEMA),
                            "low_income_hispanic", "upper_income_hispanic", "tier", 73).first()
    assert row.statistic is None and row.p_value is None


def test_chi_square_tail_matches_closed_forms():
    for x in (0.1, 1.8, 7.0, 30.0):
        assert chi2_survival(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
        assert chi2_survival(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)
    assert chi2_survival(None, 2) is None


def test_metrics_and_confusion_counts(spark):
    scored = spark.createDataFrame([("test", a, p) for p, a in
                                    zip((1, 1, 0, 0, 0), (1, 0, 0, 0, 0))],
                                   "split string, actual int, predicted int")
    m = binary_metrics(scored).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (1, 1, 0, 3)
    assert m.accuracy == pytest.approx(0.8) and m.f1 == pytest.approx(2 / 3)
    cells = {(r.actual, r.predicted): r.n for r in confusion(scored).collect()}
    assert cells == {(1, 1): 1, (0, 1): 1, (1, 0): 0, (0, 0): 3}


def test_cohort_independence_on_a_two_by_two_table(spark):
    from tractwise.plans.statistics import cohort_association
    low = [(f"a{i}", 20000, 0.9, 0.1, 5.0 if i < 2 else 2.0) for i in range(10)]
    upper = [(f"b{i}", 60000, 0.9, 0.1, 5.0 if i < 6 else 2.0) for i in range(10)]
    df = spark.createDataFrame(low + upper, FEATURE_SCHEMA)
    row = cohort_association(df, "low_income_hispanic", "upper_income_hispanic").first()
    # Counts 8, 2 / 4, 6 against expected 6, 4 / 6, 4.
    statistic = 4 / 6 + 1 + 4 / 6 + 1
    assert (row.n, row.dof) == (20, 1)
    assert row.statistic == pytest.approx(statistic)
    assert row.p_value == pytest.approx(math.erfc(math.sqrt(statistic / 2)), rel=1e-9)


def test_subject_alignment_keeps_every_area_and_its_cells(spark):
    from tractwise.plans.quality import subject_columns
    race = extract(spark, [DESCRIPTION, {"geo_id2": "000000000001", "hd01_vd01": "10"},
                           {"geo_id2": "000000000002", "hd01_vd01": "20"}], 1)
    eth = extract(spark, [{"geo_id2": "000000000002", "hd01_vd01": "21"},
                          {"geo_id2": "000000000003", "hd01_vd01": "30"},
                          {"geo_id2": "000000000003", "hd01_vd01": "31"}], 1)
    out = {r.blockgroup: r for r in subject_columns({"acs_race": race, "acs_ethnicity": eth})
           .collect()}
    # Area 3 has two different ethnicity rows, so it is dropped from that extract.
    assert set(out) == {"000000000001", "000000000002"}
    assert out["000000000002"].acs_race_hd01_vd01 == "20"
    assert out["000000000002"].acs_ethnicity_hd01_vd01 == "21"
    assert out["000000000001"].acs_ethnicity_hd01_vd01 is None
