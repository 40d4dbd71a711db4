"""Incremental secret scanning over all versions of all files, using a ledger of previous scans.

Each version is content-addressed by the SHA-256 of its text, its *blob*. The ledger records which rule versions each
blob has been scanned with and their findings. A run scans only the (blob, rule version) pairs missing from the ledger,
so new history or a changed rule needs no full rescan, and then joins the findings back to every path with that blob.

Implemented entirely in Spark SQL. The ledger stores offsets only, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_sort,
    arrays_zip,
    coalesce,
    collect_list,
    collect_set,
    element_at,
    explode,
    expr,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from filingmart.operators.joins import lookup_join
from filingmart.runtime.files import HadoopFolder
from filingmart.runtime.scratch import materialize, materialize_with_metrics

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """Detects leftmost, non-overlapping Java regex matches whose capture ``group`` is at least ``min_length`` long.

    The ``pattern`` must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Credentials identifiable by a well-known format.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class SecretScanResult:
    """The ``findings`` of a run and the number of (blob, rule version) pairs it scanned."""

    findings: DataFrame
    scanned_pairs: int


def scan_secrets(
    versions: DataFrame,
    ledger_dir: str,
    keys: Sequence[str],
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> SecretScanResult:
    """Scan the ``text`` of all ``versions``, identified by ``keys`` (e.g. path and commit), and update the ledger.

    The findings have one row per input row, including duplicates and null keys: the key columns, ``blob`` in hex, and
    ``spans`` of ``kind``, ``start`` and ``end`` (code points, end exclusive), sorted by start, then rule order. Null
    text is treated as the empty blob, and other columns are ignored.

    Ledger rows are self-contained and duplicates are tolerated, so a run interrupted at any point is safe to retry.
    """
    spark = versions.sparkSession
    rule_versions = array(*(lit(rule.version) for rule in rules))
    text = coalesce("text", lit(""))
    blob = unhex(sha2(text, 256))
    contents = versions.select(
        struct(*keys).alias("key"), blob.alias("blob"), text.alias("text")
    )
    blob_refs = materialize(contents.drop("text"))

    blobs = blob_refs.groupBy("blob").agg(F.min("key").alias("key"))
    scan_history = lookup_join(
        blobs, _collect_per_blob(read_ledger(spark, ledger_dir), "rules"), ["blob"]
    )
    unscanned = scan_history.withColumn(
        "rules", coalesce(array_except(rule_versions, "rules"), rule_versions)
    ).filter("size(rules) > 0")
    pending, metrics = materialize_with_metrics(unscanned, pairs=F.sum(size("rules")))
    if metrics["pairs"]:
        _scan_blobs(
            lookup_join(contents, pending, ["key", "blob"], "inner"), rules
        ).write.parquet(ledger_dir, "append")

    blob_findings = _collect_per_blob(read_ledger(spark, ledger_dir), "findings")
    spans = _findings_to_spans(
        coalesce("findings", array()),
        rule_versions,
        array(*(lit(rule.kind) for rule in rules)),
    )
    findings = lookup_join(blob_refs, blob_findings, ["blob"]).select(
        "key.*", expr("lower(hex(blob)) AS blob"), spans.alias("spans")
    )
    return SecretScanResult(findings, metrics["pairs"] or 0)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger: one row per scan of a ``blob``, with the rule versions (``rules``) and their ``findings``."""
    HadoopFolder(spark, ledger_dir).create()
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)


def _collect_per_blob(ledger: DataFrame, column: str) -> DataFrame:
    """Collect the distinct elements of an array column per blob. Each blob has only a few scans."""
    entries = ledger.select("blob", explode(column).alias("entry"))
    return entries.groupBy("blob").agg(collect_set("entry").alias(column))


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its pending ``rules``, using a running sum of gap and match lengths to compute offsets."""
    match_exprs = (
        when(array_contains("rules", rule.version), _match_rule(rule)) for rule in rules
    )
    scanned = blobs.select(
        "blob", "rules", flatten(array_compact(array(*match_exprs))).alias("matches")
    )
    exploded = scanned.dropDuplicates(["blob"]).selectExpr(
        "blob", "rules", "posexplode_outer(matches) AS (step, match)"
    )
    window = Window.partitionBy("blob", "match.rule").orderBy("step")
    with_offsets = exploded.withColumn("end", F.sum("match.advance").over(window))
    finding = expr(
        "if(match.passes, struct(match.rule, end - match.length AS start, end), NULL)"
    )
    return with_offsets.groupBy("blob", "rules").agg(
        collect_list(finding).alias("findings")
    )


def _match_rule(rule: SecretRule) -> Column:
    """Return each match's ``length``, whether it ``passes`` the length check, and its end relative to the previous one."""
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole"]).alias("length"),
            (length(part["value"]) >= rule.min_length).alias("passes"),
        )

    matches = F.filter(parts, lambda part: part["whole"].isNotNull())
    return when(regexp_like("text", pattern), transform(matches, to_match_struct))


def _findings_to_spans(
    findings: Column, rule_versions: Column, kinds: Column
) -> Column:
    """Convert findings to sorted spans labelled with their ``kinds``, dropping those not from ``rule_versions``."""

    def to_sort_key(finding: Column) -> Column:
        rule_index = array_position(rule_versions, finding["rule"])
        return struct(
            finding["start"].alias("start"),
            rule_index.alias("rule"),
            finding["end"].alias("end"),
        )

    def resolve_kind(span: Column) -> Column:
        kind = element_at(kinds, span["rule"].cast("int"))
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        array_sort(
            F.filter(transform(findings, to_sort_key), lambda span: span["rule"] > 0)
        ),
        resolve_kind,
    )
