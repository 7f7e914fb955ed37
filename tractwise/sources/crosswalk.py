"""Stored answers of the map service that lists tracts and block groups.

Each response body is JSON ``{"rows": [{"tract": N, "blockgroup": N}, ...]}``
with ids as numbers (leading zeros lost), an error body ``{"error": [...]}``,
or truncated text.  A page of a county may be fetched several times; the
latest fetch that parsed wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.functions.json_text import whole_json
from tractwise.functions.values import pad_id

TRACT_WIDTH = 11
BLOCKGROUP_WIDTH = 12


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``rows`` (NULL unless the body is JSON with a rows array) and ``body_status``.

    ``body_status`` is ``ok``, ``error_body`` (an object with an error member and no
    rows array), ``no_rows_array`` (other JSON without one) or ``unparseable``.
    Ids may be written as numbers, decimals or text.
    """
    listed = F.try_variant_get("_body", "$[0].rows", "array<variant>")
    status = (F.when(F.col("_body").isNull(), "unparseable").when(listed.isNotNull(), "ok")
              .when(F.try_variant_get("_body", "$[0].error", "variant").isNotNull(), "error_body")
              .otherwise("no_rows_array"))
    number = lambda row, name: F.try_variant_get(row, f"$.{name}", "double").cast("long").alias(name)
    return (responses.withColumn("_body", whole_json(F.col("body")))
            .withColumn("body_status", status)
            .withColumn("rows", F.transform(listed, lambda row: F.struct(number(row, "tract"), number(row, "blockgroup"))))
            .drop("_body"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used, by id, with the reason."""
    return (parse_responses(responses).where(F.col("body_status") != "ok")
            .select("response_id", "county", "page_no", "fetched_at",
                    F.col("body_status").alias("reason")))


def latest_pages(responses: DataFrame) -> DataFrame:
    """Per (county, page_no), the rows of the latest fetch that parsed.

    Ties on ``fetched_at`` go to the larger ``response_id``.  One aggregation
    keyed by page; the partial aggregate keeps one candidate per page and task
    before the shuffle.
    """
    ok = parse_responses(responses).where(F.col("body_status") == "ok")
    return ok.groupBy("county", "page_no").agg(
        F.max_by("rows", F.struct("fetched_at", "response_id")).alias("rows"))


def listed_rows(pages: DataFrame) -> DataFrame:
    """Explode chosen pages to (tract, blockgroup) text ids, repeats kept as listed."""
    return (pages.select(F.inline("rows"))
            .select(pad_id("tract", TRACT_WIDTH).alias("tract"),
                    pad_id("blockgroup", BLOCKGROUP_WIDTH).alias("blockgroup")))


def all_listed_blockgroups(responses: DataFrame) -> DataFrame:
    """Block group ids named by any response that parsed, whatever the fetch."""
    ok = parse_responses(responses).where(F.col("body_status") == "ok")
    return listed_rows(ok.select("rows")).select("blockgroup")
