"""Secrets in versioned texts, scanned once per distinct content and rule version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.arrays import regex_spans
from cuadra.sources.tables import path_exists


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least_chars`` characters.

    A new ``version`` makes later runs scan all known contents again for this rule.
    """

    kind: str
    pattern: str
    group: int = 0
    least_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


ASSIGNED = SecretRule(
    "assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)
# Runs of one character class are matched whole, so their least length can stand in the pattern.
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]{14,}")
HEX_STRING = SecretRule("hex", r"[0-9a-f]{16,}")
RULES = [
    ASSIGNED, ACCESS_KEY, HEX_STRING,
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}+-----END"),
]

LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<start:bigint,stop:bigint,rule:string>>"


def content_id(text: Column) -> Column:
    """Address of a text by its content; null and empty texts have the same."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_blobs(versions: DataFrame, ledger: DataFrame | None, rules: list[SecretRule] = RULES,
                   text_col: str = "text") -> DataFrame:
    """Ledger rows for the contents and rule versions that ``ledger`` does not hold yet.

    Each distinct text is scanned once, however many versions or paths share
    it, and only for rules that it has not been scanned for. Columns:
    ``blob`` (SHA-256 of the text), ``rules`` (those scanned for now) and
    ``spans`` (code points, end exclusive). Texts without findings are
    recorded too.
    """
    current = F.array(*[F.lit(r.key) for r in rules])
    blobs = (versions.select(content_id(F.col(text_col)).alias("blob"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("body"))
             .groupBy("blob").agg(F.first("body").alias("body")))
    if ledger is None:
        blobs = blobs.withColumn("pending", current)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("scanned"))
        pending = F.when(F.col("scanned").isNull(), current).otherwise(F.array_except(current, "scanned"))
        blobs = blobs.join(known, "blob", "left").withColumn("pending", pending).filter(F.size("pending") > 0)
    spans = F.concat(*[_findings(F.col("body"), rule) for rule in rules])
    return blobs.select("blob", F.col("pending").alias("rules"), spans.alias("spans"))


def _findings(text: Column, rule: SecretRule) -> Column:
    scanned = F.when(F.array_contains("pending", rule.key), text)
    long_enough = F.filter(regex_spans(scanned, rule.pattern, rule.group),
                           lambda s: F.char_length(s["value"]) >= rule.least_chars)
    return F.transform(long_enough, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), F.lit(rule.key).alias("rule")))


def update_ledger(versions: DataFrame, path: str, rules: list[SecretRule] = RULES,
                  text_col: str = "text") -> DataFrame:
    """Scan what the Parquet ledger at ``path`` lacks, append it there and return the whole ledger."""
    spark = versions.sparkSession
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path) if path_exists(spark, path) else None
    scan_new_blobs(versions, ledger, rules, text_col).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: list[SecretRule] = RULES,
                     text_col: str = "text") -> DataFrame:
    """Give every version or path the findings of its content.

    The text column is replaced by ``spans``: structs of ``start``, ``place``
    (of the rule in ``rules``), ``stop`` and ``kind``, in that order. Only
    findings of the given rule versions count. Rows whose content has none,
    or is not in the ledger, get an empty list.
    """
    places = F.array(*[F.lit(r.key) for r in rules])
    spans = F.transform(F.filter(F.flatten(F.collect_list("spans")), lambda s: F.array_contains(places, s["rule"])),
                        lambda s: F.struct(s["start"].alias("start"), F.array_position(places, s["rule"]).alias("place"),
                                           s["stop"].alias("stop"),
                                           F.substring_index(s["rule"], "/", 1).alias("kind")))
    found = (ledger.filter(F.size("spans") > 0).groupBy("blob")
             .agg(F.array_sort(spans).alias("spans")).withColumnRenamed("blob", "_found_blob"))
    addressed = versions.withColumn("_blob", content_id(F.col(text_col))).drop(text_col, "spans")
    return (addressed.join(found, F.col("_blob") == F.col("_found_blob"), "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)))
            .drop("_blob", "_found_blob"))
