"""A refreshed feature table equals a full build; gaps name the sources; shuffled accuracy is exact."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tractwise.plans import feature_upkeep, models
from tractwise.plans.features import features_from
from tractwise.sources.tables import read_table

from .conftest import rows_of_spark


def test_refreshed_table_equals_a_full_build(spark, odd, tmp_path):
    responses = read_table(spark, odd, "crosswalk_responses")
    part = F.pmod(F.xxhash64("response_id"), F.lit(3))
    path = f"{tmp_path}/features"
    build = lambda rows: feature_upkeep.build_features(spark, odd, rows)
    feature_upkeep.write_version(build(responses.where(part == 0)).withColumn("present", F.lit(True)), path, 0)
    for version in (1, 2):
        changes = feature_upkeep.refresh_features(spark, odd, responses.where(part < version), responses.where(part == version), path, version)
        old, new = ({r[0]: r for r in build(responses.where(part < v)).collect()} for v in (version, version + 1))
        expected = {(k, "added" if k not in old else "removed" if k not in new else "changed") for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
        assert expected and {tuple(r) for r in changes.collect()} == expected
    assert rows_of_spark(feature_upkeep.current_features(spark, path)) == rows_of_spark(features_from(spark, odd))
    again = feature_upkeep.refresh_features(spark, odd, responses, responses.limit(0), path, 3)
    assert again.count() == 0


def test_gaps_are_the_areas_that_the_table_lacks(spark, odd):
    surveyed = {r[0] for name in ("acs_sex_age", "acs_race", "acs_median_income", "acs_income_brackets", "acs_ethnicity")
                for r in read_table(spark, odd, name).where("geo_id2 <> 'Id2'").select("geo_id2").collect()}
    gaps = feature_upkeep.feature_table_gaps(spark, odd).collect()
    built = {r.blockgroup for r in features_from(spark, odd).select("blockgroup").collect()}
    assert {r.blockgroup for r in gaps} == surveyed - built and all(any(r[1:]) and None not in r for r in gaps)


def test_shuffled_accuracy_equals_the_mean_over_many_shuffles(spark):
    draw = random.Random(3)
    rows = [(str(k), draw.random(), draw.random(), 1.0) for k in range(600)]
    rows = [(*r, int(r[1] > 0.6 or r[2] > 0.8), "train" if k % 2 else "test") for k, r in enumerate(rows)]
    data = models._assemble(spark.createDataFrame(rows, "blockgroup string, a double, b double, c double, actual int, split string"), "abc")
    tree = models.DecisionTreeClassifier(maxDepth=3, labelCol="actual").fit(data.where("split = 'train'"))
    got = {r.feature: r for r in models.shuffled_accuracy(tree, data.where("split = 'test'"), list("abc")).collect()}
    test = [r for r in rows if r[5] == "test"]
    predict = {}
    for i, name in enumerate("ab", 1):
        pairs = [(x[1:4], y[i]) for x in test for y in draw.sample(test, 40)]
        moved = [tuple(v if k == i - 1 else own for k, own in enumerate(x)) for x, v in pairs]
        frame = models._assemble(spark.createDataFrame([(*m, x[4]) for m, x in zip(moved, [x for x in test for _ in range(40)])], "a double, b double, c double, actual int"), "abc")
        predict[name] = tree.transform(frame).agg(F.avg((F.col("prediction") == F.col("actual")).cast("double"))).first()[0]
        assert abs(got[name].shuffled_accuracy - predict[name]) < 0.02 < got[name].accuracy - predict[name]
    assert got["c"].n_splits == 0 and got["c"].shuffled_accuracy == got["c"].accuracy == got["a"].accuracy
