"""Composable cleaning steps on a small extract."""

from __future__ import annotations

import pytest

from tractwise.operators.cleaning import (decode_top_code, drop_incomplete, keep_estimates,
                                          min_total_filter, normalize_geo_key, nullable_cast,
                                          sentinels_to_null, strict_cast, strip_separators,
                                          table_shape)

from .helpers import extract


def test_cleaning_chain(spark):
    rows = [{"geo_id2": "10014802901", "hd01_vd01": "250,000+"},
            {"geo_id2": "480290001001", "hd01_vd01": "-"},
            {"geo_id2": "480290001002", "hd01_vd01": "1,250"}]
    df = (extract(spark, rows, 1).transform(normalize_geo_key).transform(keep_estimates)
          .transform(lambda d: decode_top_code(d, ["hd01_vd01"]))
          .transform(lambda d: sentinels_to_null(d, ["hd01_vd01"]))
          .transform(lambda d: strip_separators(d, ["hd01_vd01"]))
          .transform(lambda d: nullable_cast(d, ["hd01_vd01"], "bigint")))
    assert df.columns == ["blockgroup", "hd01_vd01"]
    got = {r.blockgroup: r.hd01_vd01 for r in df.collect()}
    assert got == {"010014802901": 250000, "480290001001": None, "480290001002": 1250}
    assert drop_incomplete(df).count() == 2
    assert min_total_filter(df, "hd01_vd01", 1250).count() == 1
    shape = table_shape(df).first()
    assert (shape.n_rows, shape.n_columns) == (3, 2)


def test_strict_cast_raises_on_text(spark):
    df = spark.createDataFrame([("12",), ("x",)], "v string")
    with pytest.raises(Exception):
        strict_cast(df, ["v"], "bigint").collect()
