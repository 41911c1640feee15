"""Per-note derivations: slugs, front matter, dates, plain text and outline.

Notes are rows of ``(path, text, modified)``. Everything except the YAML
front matter is computed with built-in string and array expressions; the
header block alone (not the note body) goes through a vectorised pandas UDF
that uses a stock YAML parser.
"""

from __future__ import annotations

import sys
import datetime as dt

import pandas as pd
import yaml
from pyspark.sql import Column, DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (ArrayType, BooleanType, StringType, StructField,
                               StructType)

# Folder names skipped when scanning the notes.
IGNORED_SEGMENTS = ["private", "templates", ".obsidian"]
# Parameter "now" used where a note's date cannot be read.
DEFAULT_NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)

HEADER_RE = r"(?s)\A---[ \t]*\r?\n(.*?)(?m:^)---[ \t]*(?:\r?\n|\z)"
FENCE_RE = r"(?s)```.*?```"
COMMENT_RE = r"(?s)%%.*?%%"


# ---- slugs ------------------------------------------------------------------

def slug_segments(col: Column) -> Column:
    """Slug rules applied inside every '/'-separated segment."""
    s = F.regexp_replace(col, r"(?U)\s", "-")
    s = F.regexp_replace(s, "&", "-and-")
    s = F.regexp_replace(s, "%", "-percent")
    return F.regexp_replace(s, r"[?#]", "")


def path_slug(col: Column) -> Column:
    """Canonical slug of a file path: no .md/.html, segment rules, '_index' -> 'index'."""
    s = slug_segments(F.regexp_replace(col, r"\.(md|html)$", ""))
    return F.regexp_replace(s, r"(^|/)_index$", "$1index")


def document_slugs(notes: DataFrame, ignored: list[str] = IGNORED_SEGMENTS) -> DataFrame:
    """Notes outside ignored folders, with slug and base name (last slug segment)."""
    segs = F.split("path", "/")
    keep = ~F.exists(segs, lambda s: s.isin(ignored))
    out = notes.filter(keep).withColumn("slug", path_slug(F.col("path")))
    return out.withColumn("base", F.element_at(F.split("slug", "/"), -1))


# ---- front matter -------------------------------------------------------------

class _TextDatesLoader(yaml.SafeLoader):
    """Safe YAML loader that keeps dates as text, so invalid days do not fail a header."""


_TextDatesLoader.yaml_implicit_resolvers = {
    first: [(tag, rx) for tag, rx in resolvers if tag != "tag:yaml.org,2002:timestamp"]
    for first, resolvers in yaml.SafeLoader.yaml_implicit_resolvers.items()
}

HEADER_SCHEMA = StructType([
    StructField("ok", BooleanType()),
    StructField("title", StringType()),
    StructField("tags", ArrayType(StringType())),
    StructField("aliases", ArrayType(StringType())),
    StructField("draft", BooleanType()),
    StructField("publish", BooleanType()),
    StructField("description", StringType()),
    StructField("permalink", StringType()),
    StructField("created", StringType()),
    StructField("modified", StringType()),
    StructField("published", StringType()),
])

# Header keys per resolved date, first present key wins.
DATE_KEYS = {
    "created": ["created", "date"],
    "modified": ["modified", "lastmod", "updated", "last-modified"],
    "published": ["published", "publishDate", "date"],
}


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _listish(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return [_text(x) for x in v if x is not None]
    return [part for part in _text(v).split(",")]


def _first(d: dict, keys: list[str]):
    for k in keys:
        if k in d and d[k] is not None:
            return _text(d[k])
    return None


def _parse_header(block):
    empty = {f.name: None for f in HEADER_SCHEMA.fields}
    if block is None:
        return {**empty, "ok": False}
    try:
        data = yaml.load(block, Loader=_TextDatesLoader)
    except yaml.YAMLError:
        return {**empty, "ok": False}
    if data is None:
        data = {}
    if not isinstance(data, dict):
        return {**empty, "ok": False}
    tags = data.get("tags") if data.get("tags") is not None else data.get("tag")
    aliases = data.get("aliases") if data.get("aliases") is not None else data.get("alias")
    return {
        "ok": True,
        "title": _text(data.get("title")),
        "tags": _listish(tags),
        "aliases": _listish(aliases),
        "draft": data.get("draft") is True or data.get("draft") == "true",
        "publish": data.get("publish") is True or data.get("publish") == "true",
        "description": _text(data.get("description")),
        "permalink": _text(data.get("permalink")),
        **{name: _first(data, keys) for name, keys in DATE_KEYS.items()},
    }


# Ship this module's UDF code with the task, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(HEADER_SCHEMA)
def parse_header(blocks: pd.Series) -> pd.DataFrame:
    """YAML front matter block -> typed header fields (vectorised over a batch)."""
    return pd.DataFrame([_parse_header(b) for b in blocks], columns=HEADER_SCHEMA.names)


def header_block(text: Column) -> Column:
    """The front-matter text between the opening and closing '---' lines, or null."""
    return F.when(text.rlike(HEADER_RE), F.regexp_extract(text, HEADER_RE, 1))


def body_of(text: Column) -> Column:
    """Note text after the front-matter block."""
    return F.regexp_replace(text, HEADER_RE, "")


def _clean_list(arr: Column, slug: bool) -> Column:
    items = F.transform(arr, lambda t: F.trim(t))
    if slug:
        items = F.transform(items, lambda t: slug_segments(t))
    return F.array_distinct(F.filter(items, lambda t: t != ""))


def document_metadata(docs: DataFrame) -> DataFrame:
    """Front matter as columns: title, tags, aliases, draft, publish, description.

    Also carries ``permalink`` and the raw date texts for later steps.
    """
    parsed = docs.withColumn("_h", parse_header(header_block(F.col("text"))))
    stem = F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.[^.]*$", "")
    title = F.col("_h.title")
    empty = F.array().cast("array<string>")
    return parsed.select(
        "*",
        F.coalesce(F.col("_h.ok"), F.lit(False)).alias("has_header"),
        F.when(title.isNotNull() & (F.trim(title) != ""), title).otherwise(stem).alias("title"),
        F.coalesce(_clean_list(F.col("_h.tags"), True), empty).alias("tags"),
        F.coalesce(_clean_list(F.col("_h.aliases"), False), empty).alias("aliases"),
        F.coalesce(F.col("_h.draft"), F.lit(False)).alias("draft"),
        F.coalesce(F.col("_h.publish"), F.lit(False)).alias("publish"),
        F.col("_h.description").alias("description"),
        F.col("_h.permalink").alias("permalink"),
    )


# ---- dates --------------------------------------------------------------------

def parse_note_date(col: Column) -> Column:
    """yyyy-MM-dd or M/d/yyyy (UTC midnight), or an ISO timestamp with a zone."""
    s = F.trim(col)
    day = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                 F.call_function("try_to_date", s, F.lit("yyyy-MM-dd")))
    us = F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
                F.call_function("try_to_date", s, F.lit("M/d/yyyy")))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                         r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"), s.try_cast("timestamp"))
    return F.coalesce(F.coalesce(day, us).cast("timestamp"), iso)


def with_dates(meta: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Add created, modified (file time when absent) and published (now when absent)."""
    now_lit = F.lit(now).cast("timestamp")

    def resolve(src: str, fallback: Column) -> Column:
        raw = F.col(f"_h.{src}")
        return F.when(raw.isNull(), fallback).otherwise(F.coalesce(parse_note_date(raw), now_lit))

    return meta.withColumns({
        "created": resolve("created", F.col("modified")),
        "modified": resolve("modified", F.col("modified")),
        "published": resolve("published", now_lit),
    })


def document_dates(meta: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return with_dates(meta, now).select("slug", "created", "modified", "published")


# ---- plain text, summaries and reading stats ------------------------------------

def strip_markup(body: Column) -> Column:
    """Plain text of a Markdown body: no code, comments, embeds or link syntax."""
    s = F.regexp_replace(body, FENCE_RE, "")
    s = F.regexp_replace(s, COMMENT_RE, "")
    s = F.regexp_replace(s, r"!\[\[[^\]]*\]\]", "")
    s = F.regexp_replace(s, r"\[\[[^\]|]*\|([^\]]*)\]\]", "$1")
    s = F.regexp_replace(s, r"\[\[([^\]#|]*)(#[^\]|]*)?\]\]", "$1")
    s = F.regexp_replace(s, r"\[([^\]]*)\]\([^)]*\)", "$1")
    s = F.regexp_replace(s, r"(?m)^[ \t]*#{1,6}[ \t]+", "")
    s = F.regexp_replace(s, r"(?<=^|\s)\^[A-Za-z0-9-]+(?=\s|$)", "")
    return F.trim(F.regexp_replace(s, r"(?U)\s+", " "))


def lead_sentences(plain: Column, limit: int = 150, cut: int = 300) -> Column:
    """Leading whole sentences within ``limit`` characters (at least one), cut at ``cut``."""
    sentences = F.split(plain, r"(?<=[.!?]) ")
    acc = F.aggregate(
        sentences,
        F.struct(F.lit("").alias("text"), F.lit(False).alias("done")),
        lambda st, x: F.when(st["done"], st).otherwise(
            F.when(st["text"] == "", F.struct(x.alias("text"), F.lit(False).alias("done")))
            .when(F.length(st["text"]) + 1 + F.length(x) <= limit,
                  F.struct(F.concat_ws(" ", st["text"], x).alias("text"), F.lit(False).alias("done")))
            .otherwise(F.struct(st["text"].alias("text"), F.lit(True).alias("done")))),
        lambda st: st["text"])
    return F.when(F.length(acc) > cut, F.concat(F.substring(acc, 1, cut), F.lit("..."))) \
        .otherwise(acc)


def with_summary(meta: DataFrame) -> DataFrame:
    """Add the body as ``plain`` text; ``description`` defaults to its leading sentences."""
    plain = strip_markup(body_of(F.col("text")))
    desc = F.col("description")
    given = desc.isNotNull() & (F.trim(desc) != "")
    return meta.withColumn("plain", plain).withColumn(
        "description", F.when(given, desc).otherwise(lead_sentences(F.col("plain"))))


def document_summaries(meta: DataFrame) -> DataFrame:
    return with_summary(meta).select("slug", "plain", "description")


def reading_stats(summaries: DataFrame, wpm: int = 200) -> DataFrame:
    words = F.when(F.col("plain") == "", F.lit(0)).otherwise(F.size(F.split("plain", " ")))
    return summaries.select("slug", words.cast("bigint").alias("words"),
                            F.ceil(words / F.lit(wpm)).cast("bigint").alias("minutes"))


# ---- outline ----------------------------------------------------------------------

HEADING_RE = r"(?m)^(#{1,6}) (.*)$"


def anchor_of(text: Column) -> Column:
    s = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N} _-]", "")
    return F.regexp_replace(s, " ", "-")


def headings(docs: DataFrame) -> DataFrame:
    """Every heading outside code fences: (slug, pos, level, text, anchor)."""
    body = F.regexp_replace(body_of(F.col("text")), FENCE_RE, "")
    marks = F.regexp_extract_all(body, F.lit(HEADING_RE), 1)
    texts = F.regexp_extract_all(body, F.lit(HEADING_RE), 2)
    pairs = F.arrays_zip(marks.alias("m"), texts.alias("t"))
    out = (docs.select("slug", F.posexplode(pairs).alias("i", "h"))
           .select("slug", (F.col("i") + 1).alias("pos"), F.length("h.m").alias("level"),
                   F.trim("h.t").alias("text")))
    return out.withColumn("anchor", anchor_of(F.col("text")))


def unique_anchors(heads: DataFrame) -> DataFrame:
    """Repeated anchors in a note get '-1', '-2', ... in text order.

    The window is per (note, anchor), so it never spans more than one note.
    """
    w = Window.partitionBy("slug", "anchor").orderBy("pos")
    n = F.row_number().over(w) - 1
    return heads.withColumn("anchor", F.when(n == 0, F.col("anchor"))
                            .otherwise(F.concat_ws("-", F.col("anchor"), n.cast("string"))))


def document_outline(docs: DataFrame, max_depth: int = 3) -> DataFrame:
    heads = headings(docs).filter(F.col("level") <= max_depth)
    per_note = heads.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"), F.min("level").alias("_top"))
    kept = heads.join(per_note.filter(F.col("_n") >= 2), "slug")
    renumbered = kept.withColumn("pos", F.row_number().over(
        Window.partitionBy("slug").orderBy("pos")))
    return unique_anchors(renumbered).select(
        "slug", F.col("pos").cast("int"), (F.col("level") - F.col("_top")).cast("int").alias("depth"),
        "text", "anchor")
