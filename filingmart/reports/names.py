"""Entity resolution for insurers across spelling variants, name changes and code changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
)

from filingmart.functions.json_text import strip_literal_marker
from filingmart.functions.text import normalize_company_name
from filingmart.model.feeds import COMPANY_FEEDS
from filingmart.model.tables import COMPANY_FACT_TABLES
from filingmart.operators.components import find_connected_components
from filingmart.operators.joins import lookup_join, union_all
from filingmart.plans.mart import MART_FACTS, sector_summary
from filingmart.runtime.scratch import materialize
from filingmart.sources.fetches import FetchFilter, read_raw_fetches
from filingmart.sources.stored import read_pages, read_tables


def build_canonical_name_map(mentions_df: DataFrame) -> DataFrame:
    """Map each distinct ``company_name`` to the most frequent spelling with the same normalized name.

    Ties go to the lexicographically smallest spelling.
    """
    name_counts_df = (
        mentions_df.filter("company_name IS NOT NULL")
        .groupBy("company_name")
        .agg(count("*").alias("row_count"))
    )
    name_key = normalize_company_name(col("company_name")).alias("name_key")
    variants_df = materialize(
        name_counts_df.select("company_name", name_key, "row_count")
    )
    canonical_df = variants_df.groupBy("name_key").agg(
        count("*").alias("variant_count"),
        expr("min(struct(-row_count, company_name)).company_name AS canonical_name"),
    )
    return lookup_join(variants_df, canonical_df, ["name_key"])


def resolve_insurer_identities(mentions_df: DataFrame) -> DataFrame:
    """Resolve all names linked by a shared company code, directly or transitively, to a single insurer.

    ``mentions_df`` has a ``company_name``, a nullable ``company_code`` and the ``run_at`` of the source fetch.
    ``insurer_name`` is the insurer's lexicographically smallest name and ``latest_name`` is its most recently seen one.
    """
    name_codes_df = materialize(
        mentions_df.groupBy("company_name", "company_code").agg(
            F.max("run_at").alias("last_seen")
        )
    )
    with_code_df = name_codes_df.filter("company_code IS NOT NULL")
    # Linking each name to the smallest name for its code connects them all without generating every pairwise edge.
    anchors_df = with_code_df.groupBy("company_code").agg(
        F.min("company_name").alias("anchor")
    )
    components_df = find_connected_components(
        lookup_join(with_code_df, anchors_df, ["company_code"]).select(
            "company_name", "anchor"
        )
    )
    resolved_df = lookup_join(
        name_codes_df,
        components_df.withColumnRenamed("node", "company_name"),
        ["company_name"],
    ).withColumn("insurer_name", coalesce("root", "company_name"))
    newest_first_sql = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - last_seen"
    insurers_df = resolved_df.groupBy("insurer_name").agg(
        count_distinct("company_name").alias("name_count"),
        count_distinct("company_code").alias("code_count"),
        expr(
            f"min(struct({newest_first_sql}, company_name)).company_name AS latest_name"
        ),
    )
    return lookup_join(
        resolved_df.select("company_name", "insurer_name").distinct(),
        insurers_df,
        ["insurer_name"],
    )


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling in the eight company tables to its canonical name, so that joins on name match."""
    facts = read_tables(spark, data_dir, COMPANY_FACT_TABLES)
    return build_canonical_name_map(
        union_all(df.select("company_name") for df in facts.values())
    )


def mart_unified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector summary using canonical names, merging metrics that were split across spelling variants."""
    name_map_df = materialize(
        company_name_variants(spark, data_dir).filter("company_name != canonical_name")
    )
    canonical_facts = {
        spec: lookup_join(
            df, name_map_df.select("company_name", "canonical_name"), ["company_name"]
        ).withColumn("company_name", coalesce("canonical_name", "company_name"))
        for spec, df in read_tables(spark, data_dir, MART_FACTS).items()
    }
    return sector_summary(canonical_facts)


def company_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track insurers across name changes using the company codes in the raw pages, which the fact tables omit."""

    def with_name_and_code(items_df: DataFrame) -> DataFrame:
        source_fields = {"company_name": "fncoNm", "company_code": "fncoCd"}
        return items_df.withColumns(
            {
                column: nullif(strip_literal_marker(col("item")[field]), lit(""))
                for column, field in source_fields.items()
            }
        )

    fetches = read_raw_fetches(
        read_pages(spark, data_dir), COMPANY_FEEDS, with_name_and_code
    )
    return resolve_insurer_identities(
        fetches.items(FetchFilter.COMPLETE).filter("company_name IS NOT NULL")
    )
