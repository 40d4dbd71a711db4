"""Customer complaints: an example of a custom feed, added declaratively with no change to the loader."""

from pyspark.sql import DataFrame, SparkSession

from filingmart.model.specs import Feed, decimal, derived, integer, text
from filingmart.plans.loads import load_feed

COMPLAINTS = Feed(
    "complaints",
    title="공통_민원접수현황",
    columns=(
        text("company_name", "fncoNm", 100),
        text("complaint_kind", "cmplKindNm", 20),
        integer("complaint_cnt", "cmplCnt"),
        decimal("upheld_ratio", "cmplAcptRto"),
        derived("mostly_upheld", "boolean", "upheld_ratio > 50"),
    ),
)


def custom_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each insurer's complaint counts and the percentage upheld."""
    return load_feed(spark, data_dir, COMPLAINTS)
