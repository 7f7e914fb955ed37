"""Builders for small inputs in the survey extracts' stored layout."""

from __future__ import annotations


def extract(spark, rows: list[dict[str, str | None]], cells: int):
    """An all-text extract with geography columns and hd01/hd02 pairs vd01..vd<cells>.

    Each row dict gives ``geo_id2`` and any ``hd01_vdNN`` values; missing cells
    are NULL and ``geo_id``/``geo_display_label`` are derived.
    """
    columns = ["geo_id", "geo_id2", "geo_display_label"]
    for i in range(1, cells + 1):
        columns += [f"hd01_vd{i:02d}", f"hd02_vd{i:02d}"]
    data = []
    for row in rows:
        key = row["geo_id2"]
        full = {"geo_id": "Id" if key == "Id2" else f"1500000US{key}",
                "geo_display_label": "Geography" if key == "Id2" else f"Area {key}"}
        full.update(row)
        data.append(tuple(full.get(c) for c in columns))
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame(data, schema)
