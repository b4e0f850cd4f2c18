"""Incremental secret scanning over versioned texts, using only built-in Spark functions.

Each version of each path is content-addressed by the SHA-256 of its text, its *blob*. A ledger records
which rule versions have scanned each blob and their findings, so each blob is scanned once per rule:
later scans run only new or changed rules on known blobs, and all rules on new blobs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.llm.batches import (
    named,
    repartition_small_input,
    passthrough_columns,
    to_valid_utf8,
)
from waybill.operators.lookup import lookup
from waybill.sources.files import StoragePath
from waybill.sources.scratch import materialize

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match is dropped if its ``secret_group`` is
    shorter than ``min_length``.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The additional rules follow the published formats of PEM keys, JWTs, GitHub tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob and scan, with the versions of the ``rules`` run and their ``findings``."""
    if not StoragePath(spark, ledger_path).exists():
        return spark.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def scan_secrets(
    versions_df: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Incrementally scan ``text``, update the ledger at ``ledger_path`` and return the findings per input row.

    The result has the ``keep`` columns (such as a path and revision), the hex-encoded ``blob`` and its
    ``secrets``: kind, start and exclusive end in code points, sorted by start and then by position in
    ``rules``. Spans from different rules may overlap. A null text is treated as the empty blob, which has
    no secrets. ``keep`` columns may contain nulls or duplicates, and output columns replace any of the same name.

    The ledger stores only offsets, never secret values. Each ledger row records both that a scan ran
    and what it found, so an interrupted scan is safe to retry.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    spark, keep = versions_df.sparkSession, passthrough_columns(
        keep, ("blob", "secrets")
    )
    hashed_df = (
        repartition_small_input(
            versions_df.select(
                F.struct(*map(named, keep), F.lit(True)).alias("row"),
                to_valid_utf8().alias("text"),
            )
        )
        .withColumn("blob", F.unhex(F.sha2("text", 256)))
        .withColumn("holder", F.xxhash64("blob", F.col("row").cast("string")))
    )
    paths_df = materialize(hashed_df.drop("text"), "blob-paths")

    blobs_df = materialize(
        _get_pending_rules(paths_df, read_ledger(spark, ledger_path), rules),
        "due-rules",
    )
    if not blobs_df.where("size(rules) > 0").isEmpty():
        _scan(_get_pending_texts(hashed_df, blobs_df), rules).write.parquet(
            ledger_path, mode="append"
        )

    secrets_df = materialize(
        _secrets_per_blob(read_ledger(spark, ledger_path), rules), "blob-secrets"
    )
    return lookup(paths_df, secrets_df, "blob", spread_by="holder").select(
        *(F.col("row")[name].alias(name) for name in keep),
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("secrets", F.array()).alias("secrets"),
    )


def _get_pending_rules(
    paths_df: DataFrame, ledger_df: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob's pending ``rules``, row count (``n_rows``) and representative row (``holder``)."""
    combined_df = paths_df.select("blob", "holder").unionByName(
        ledger_df.select("blob", "rules"), allowMissingColumns=True
    )
    pending = F.array_except(
        F.lit([rule.version for rule in rules]), F.flatten(F.collect_set("rules"))
    ).alias("rules")
    blobs_df = combined_df.groupBy("blob").agg(
        pending, F.count("holder").alias("n_rows"), F.min("holder").alias("holder")
    )
    return blobs_df.where("n_rows > 0")


def _get_pending_texts(hashed_df: DataFrame, blobs_df: DataFrame) -> DataFrame:
    """Return a representative text for each blob with pending ``rules``.

    Most blobs have the same pending rules: all on the first scan, then none or a newly added one. That
    set is the default, so only blobs that differ from it or have duplicates to skip are joined to the texts.
    """
    default_rules = F.lit(
        blobs_df.groupBy("rules").count().orderBy(F.desc("count")).first().rules
    ).cast("array<string>")
    exceptions_df = blobs_df.where(
        (F.col("rules") != default_rules) | F.expr("n_rows > 1 AND size(rules) > 0")
    )
    overrides_df = materialize(
        exceptions_df.selectExpr("blob", "holder AS chosen", "rules"), "unusual-blobs"
    )
    texts_df = lookup(hashed_df, overrides_df, "blob", spread_by="holder").where(
        "chosen IS NULL OR chosen = holder"
    )
    return texts_df.withColumn("rules", F.coalesce("rules", default_rules)).where(
        "size(rules) > 0"
    )


def _scan(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Run each text's pending ``rules`` and return ledger rows. Match lengths are shuffled, never the text."""
    matches = F.flatten(F.array_compact(F.array(*map(_find_matches, rules))))
    scanned_df = blobs_df.select(
        "blob", "rules", matches.alias("matches")
    ).dropDuplicates(["blob", "rules"])
    exploded_df = scanned_df.select(
        "blob", "rules", F.posexplode_outer("matches").alias("place", "match")
    )
    running_window = Window.partitionBy("blob", "rules", "match.rule").orderBy("place")
    offsets_df = exploded_df.withColumn(
        "end", F.sum("match.advance").over(running_window)
    )
    finding = F.struct(
        "match.rule", (F.col("end") - F.col("match.length")).alias("start"), "end"
    )
    return offsets_df.groupBy("blob", "rules").agg(
        F.collect_list(F.when(F.col("match.passes"), finding)).alias("findings")
    )


def _find_matches(rule: Rule) -> Column:
    """Return the rule's matches, or null if the rule is not pending or does not match.

    ``advance`` is a match's end offset relative to the end of the previous match.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
    )

    def to_match_struct(part: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("passes"),
        )

    return F.when(
        F.array_contains("rules", rule.version) & F.regexp_like("text", pattern),
        F.transform(parts, to_match_struct),
    )


def _secrets_per_blob(ledger_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect the current rules' findings per blob, omitting blobs with none."""
    rule_no = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    findings_df = (
        ledger_df.select("blob", F.inline("findings"))
        .withColumn("rule_no", rule_no)
        .where("rule_no > 0")
    )
    kind = F.element_at(F.lit([rule.kind for rule in rules]), F.col("rule_no")).alias(
        "kind"
    )
    sorted_findings = F.sort_array(
        F.collect_set(
            F.struct("start", "rule_no", F.struct(kind, "start", "end").alias("span"))
        )
    )
    return findings_df.groupBy("blob").agg(sorted_findings["span"].alias("secrets"))
