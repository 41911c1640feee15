"""The corpus operators over the landed tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm import (byte_pairs, decontamination, host_reputation, language_id, ngram_model, quality_rules, secrets,
                        shared_text, simhash)
from cuadra.llm import personal_data as pii
from cuadra.llm import repeated_passages as repeats
from cuadra.llm.host_reputation import UrlRule
from cuadra.session import scratch_dir
from cuadra.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _digest(parts: Column) -> Column:
    """SHA-256 of an array's elements as text, joined by commas."""
    return F.sha2(F.concat_ws(",", parts.cast("array<string>")), 256)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages, and from which items."""
    hits = decontamination.passage_hits(_table(spark, data_dir, "documents"),
                                        _table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                       _digest(F.col("hit_items")).alias("items_sha256"),
                       decontamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digest of every document, and the digest of what its tokens decode to."""
    encoded = byte_pairs.with_token_ids(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return byte_pairs.with_decoded_bytes(encoded).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        _digest(F.col("token_ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found through a ledger of distinct contents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = secrets.update_ledger(docs, scratch_dir(spark, "secret-ledger"))
    base = ["assign", "access", "hex"]
    return secrets.findings_by_path(docs, ledger).select(
        "doc_id", *map(_count_of, base),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, _table(spark, data_dir, "labels"))
    stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge(docs, rules).select(
        "doc_id", *[F.col("stats")[s].alias(s) for s in stats], "base_failed", "kept", "rule")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the certain kinds and the places of all."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    base = [k.name for k in pii.KINDS if k.certain]
    return pii.find_personal_data(docs).select(
        "doc_id", *map(_count_of, base),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.train(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.predict(docs, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


URL_RULES = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
             UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address; a page is bad if its visible text fails the quality rules."""
    pages = _table(spark, data_dir, "pages")
    rules = quality_rules.learn_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    read = pages.select(host_reputation.host_of(F.col("url")).alias("host"),
                        host_reputation.visible_text(F.col("html")).alias("text"))
    outcomes = quality_rules.judge(read, rules).select("host", (~F.col("kept")).alias("bad"))
    judged = host_reputation.judge_urls(pages.select("page_id", "url"), host_reputation.host_reputations(outcomes),
                                        URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    part = F.crc32(F.col("doc_id").cast("string")) % 10
    return ngram_model.score_texts(docs, part != 0).select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what remains."""
    cut = repeats.cut_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of earlier ones, and the digest of the others."""
    cut = shared_text.cut_shared_text(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
