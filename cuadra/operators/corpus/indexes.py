"""Corpus-wide indexes: tags, folders, recent notes, content index, aliases, search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.corpus.documents import COMMENT_RE, FENCE_RE, body_of, path_slug, slug_segments
from cuadra.operators.ranking import top_k

# Inline '#tag': letters, digits, '-', '_', '/' after start of text or white space.
INLINE_TAG_RE = r"(?<=^|\s)#([\p{L}\p{N}_/-]+)"


def inline_tags(text: Column) -> Column:
    """Inline tags of a body outside code and comments, slugged; numeric ones dropped."""
    body = F.regexp_replace(F.regexp_replace(body_of(text), FENCE_RE, " "), COMMENT_RE, " ")
    found = F.regexp_extract_all(body, F.lit(INLINE_TAG_RE), 1)
    return F.filter(F.transform(found, lambda t: slug_segments(t)),
                    lambda t: ~t.rlike(r"^[0-9]+$") & (t != ""))


def with_parents(tags: Column) -> Column:
    """'a/b/c' also yields 'a' and 'a/b'."""
    return F.flatten(F.transform(tags, lambda t: F.transform(
        F.sequence(F.lit(1), F.size(F.split(t, "/"))),
        lambda i: F.array_join(F.slice(F.split(t, "/"), 1, i), "/"))))


def tag_index(dated: DataFrame, k: int = 10) -> DataFrame:
    """Per tag: number of notes and the first ``k`` notes (newest, then title, slug).

    ``dated`` is note metadata with its dates (``documents.with_dates``).
    The per-tag top-k is a ``row_number <= k`` filter, which Spark plans with a
    partial group limit before the shuffle, so a tag carried by a large share
    of notes still sends at most ``k`` rows per task to its reducer.
    """
    tagged = dated.select("slug", "title", "modified", F.explode(F.array_distinct(
        with_parents(F.concat(F.col("tags"), inline_tags(F.col("text")))))).alias("tag")).distinct()
    counts = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("tag").orderBy(F.desc("modified"), F.lower("title"), "slug")
    first = (tagged.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
             .groupBy("tag").agg(F.array_sort(F.collect_list(F.struct("_r", "slug"))).alias("_l")))
    return (counts.join(first, "tag")
            .select("tag", F.col("n").cast("bigint"), F.transform("_l", lambda x: x["slug"]).alias("notes")))


def natural_key(name: Column) -> Column:
    """Sort key comparing digit runs as numbers, case-insensitively."""
    parts = F.regexp_extract_all(F.lower(name), F.lit(r"([0-9]+|[^0-9]+)"), 1)

    def by_length(run: Column) -> Column:
        digits = F.regexp_replace(run, "^0+(?=.)", "")
        return F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)

    return F.concat_ws("", F.transform(parts, lambda p: F.when(p.rlike(r"^[0-9]+$"), by_length(p)).otherwise(p)))


def folder_index(dates: DataFrame) -> DataFrame:
    """Folders (proper slug prefixes) with parent, depth, children and latest date."""
    segs = F.split("slug", "/")
    rows = (dates.select("slug", "modified", segs.alias("segs"))
            .filter(F.size("segs") > 1)
            .select("slug", "modified", "segs",
                    F.explode(F.sequence(F.lit(1), F.size("segs") - 1)).alias("d")))
    rows = rows.select(
        "slug", "modified", "d",
        F.array_join(F.slice("segs", 1, F.col("d")), "/").alias("folder"),
        F.element_at("segs", F.col("d") + 1).alias("child"),
        (F.col("d") + 1 < F.size("segs")).alias("is_folder"))
    child_key = F.struct(F.when(F.col("is_folder"), 0).otherwise(1).alias("k"),
                         natural_key(F.col("child")).alias("n"), F.col("child").alias("c"))
    children = (rows.filter(F.col("is_folder") | (F.col("child") != "index"))
                .select("folder", "is_folder", "child", child_key.alias("key")).distinct()
                .groupBy("folder").agg(
                    F.count_if(F.col("is_folder")).alias("folders"),
                    F.count_if(~F.col("is_folder")).alias("notes"),
                    F.array_sort(F.collect_list("key")).alias("_keys")))
    latest = rows.groupBy("folder").agg(F.max("modified").alias("_latest"))
    index_dates = dates.select(F.regexp_replace("slug", "/index$", "").alias("folder"),
                               F.col("modified").alias("_index_mod"),
                               F.col("slug").endswith("/index").alias("_is_index")) \
        .filter("_is_index").drop("_is_index")
    out = (latest.join(children, "folder", "left").join(index_dates, "folder", "left"))
    fsegs = F.split("folder", "/")
    return out.select(
        "folder",
        F.when(F.size(fsegs) > 1, F.array_join(F.slice(fsegs, 1, F.size(fsegs) - 1), "/")).alias("parent"),
        F.size(fsegs).cast("int").alias("depth"),
        F.coalesce("notes", F.lit(0)).cast("bigint").alias("notes"),
        F.coalesce("folders", F.lit(0)).cast("bigint").alias("folders"),
        F.coalesce(F.transform("_keys", lambda x: x["c"]), F.array().cast("array<string>")).alias("children"),
        F.coalesce("_index_mod", "_latest").alias("last_modified"))


def recent_documents(published: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc_nulls_last("modified"), F.lower(F.col("title")).asc(), F.asc("slug")]
    ranked = top_k(published.select("slug", "title", "modified"), k, order)
    return ranked.select(F.col("rank").cast("int"), "slug", "title", "modified")


def content_index(published: DataFrame, resolved: DataFrame) -> DataFrame:
    """One record per published note, with its distinct resolved link targets."""
    links = resolved.groupBy(F.col("source").alias("slug")).agg(
        F.array_sort(F.collect_set("target")).alias("links"))
    empty = F.array().cast("array<string>")
    return published.join(links, "slug", "left").select(
        "slug", F.col("path").alias("file_path"), "title",
        F.coalesce("links", empty).alias("links"), "tags",
        F.col("plain").alias("content"), F.col("modified").alias("date"), "description")


def alias_map(meta: DataFrame) -> DataFrame:
    aliases = meta.select("slug", F.explode("aliases").alias("a")).select(
        path_slug(F.when(F.col("a").endswith(".md"), F.col("a"))
                  .otherwise(F.concat(F.col("a"), F.lit(".md")))).alias("alias"), "slug")
    permalinks = meta.filter(F.col("permalink").isNotNull()).select(
        F.col("permalink").alias("alias"), "slug")
    return aliases.unionByName(permalinks).distinct()


def _tokens(col: Column) -> Column:
    return F.filter(F.split(F.lower(col), r"(?U)\s+"), lambda t: t != "")


def search_index(index: DataFrame) -> DataFrame:
    """(term, field, slug) with first 0-based position and occurrence count."""
    fields = F.array(
        F.struct(F.lit("title").alias("field"), _tokens(F.col("title")).alias("toks")),
        F.struct(F.lit("content").alias("field"), _tokens(F.col("content")).alias("toks")),
        F.struct(F.lit("tags").alias("field"), _tokens(F.array_join("tags", " ")).alias("toks")))
    exploded = (index.select("slug", F.explode(fields).alias("f"))
                .select("slug", "f.field", F.posexplode("f.toks").alias("pos", "term")))
    return exploded.groupBy("term", "field", "slug").agg(
        F.min("pos").cast("int").alias("first_pos"), F.count(F.lit(1)).alias("count"))


def store_search_index(terms: DataFrame, path: str) -> None:
    """Write the rows of ``search_index`` in the order of their terms, so that a prefix is one range of the files."""
    terms.repartitionByRange("term").sortWithinPartitions("term", "field", "slug").write.mode("overwrite").parquet(path)


def stored_terms(spark, path: str, queries: DataFrame) -> DataFrame:
    """The rows of a stored search index whose term begins with a word of the queries.

    The few prefixes become filters of the scan, which skips all files and row
    groups whose range of terms has none of them.
    """
    asked = queries.select(F.explode(F.concat("terms", F.array_compact(F.array("tag")))).alias("prefix")).distinct()
    prefixes = sorted(row.prefix for row in asked.collect())
    # A prefix that continues a shorter one adds nothing.
    needed = [p for i, p in enumerate(prefixes) if not any(p.startswith(q) for q in prefixes[:i])]
    starts = reduce(lambda a, b: a | b, (F.col("term").startswith(p) for p in needed), F.lit(False))
    return spark.read.parquet(path).filter(starts)


def parse_queries(spark, queries: list[str]) -> DataFrame:
    """Query texts to (query, terms, in_tags, tag).

    ``#tag`` alone searches the tags for the tag. ``#tag words`` searches the
    text for the words, in notes that have the tag.
    """
    q = spark.createDataFrame([(x,) for x in queries], "query string")
    toks = _tokens(F.col("query"))
    first = F.coalesce(F.get(toks, F.lit(0)), F.lit(""))
    is_tag = first.startswith("#")
    tag = F.regexp_replace(first, "^#", "")
    alone = F.size(toks) == 1
    return q.select(
        "query",
        F.when(is_tag & alone, F.array(tag)).when(is_tag, F.slice(toks, F.lit(2), F.size(toks)))
        .otherwise(toks).alias("terms"),
        (is_tag & alone).alias("in_tags"), F.when(is_tag & ~alone, tag).alias("tag"))


def _matches(sidx: DataFrame, qterms: DataFrame) -> DataFrame:
    """(query, slug, field, i, best_pos) where query term i prefixes a term of a field it searches.

    The query-term table is tiny (a few terms per query), so it is broadcast
    and each index term is tested against every query term.
    """
    searched = (F.col("field") == "tags") == F.col("in_tags")
    return (sidx.join(F.broadcast(qterms), searched & F.col("term").startswith(F.col("qterm")))
            .groupBy("query", "slug", "field", "i").agg(F.min("first_pos").alias("best_pos")))


def search_hits(sidx: DataFrame, queries: DataFrame, k: int = 8) -> DataFrame:
    """Up to ``k`` notes per query and field, by the first term's position, then slug."""
    found = _matches(sidx, queries.select("query", "in_tags", F.posexplode("terms").alias("i", "qterm")))
    per_field = found.groupBy("query", "slug", "field").agg(
        F.count(F.lit(1)).alias("_hit"), F.min(F.when(F.col("i") == 0, F.col("best_pos"))).alias("_p"))
    complete = (per_field.join(F.broadcast(queries.select("query", "tag", F.size("terms").alias("_n"))), "query")
                .filter(F.col("_hit") == F.col("_n")))
    tagged = _matches(sidx, queries.filter(F.col("tag").isNotNull()).select(
        "query", F.lit(True).alias("in_tags"), F.lit(0).alias("i"), F.col("tag").alias("qterm")))
    columns = ["query", "field", "slug", "_p"]
    hits = (complete.filter(F.col("tag").isNull()).select(*columns)
            .unionByName(complete.filter(F.col("tag").isNotNull())
                         .join(tagged.select("query", "slug"), ["query", "slug"], "left_semi").select(*columns)))
    w = Window.partitionBy("query", "field").orderBy("_p", "slug")
    return (hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("query", "field", F.col("rank").cast("int"), "slug"))


def search_snippets(hits: DataFrame, index: DataFrame, queries: DataFrame,
                    width: int = 30) -> DataFrame:
    """Best window of ``width`` tokens per content hit: most matches, last on ties.

    Only content hits (at most k per query) are expanded to tokens, and the
    sliding count is a window per (query, note).
    """
    content_hits = hits.filter(F.col("field") == "content").select("query", "slug")
    docs = (content_hits.join(index.select("slug", "content"), "slug")
            .join(queries.select("query", "terms"), "query"))
    toks = docs.select("query", "slug", "terms",
                       F.posexplode(F.filter(F.split("content", r"(?U)\s+"), lambda t: t != ""))
                       .alias("pos", "tok"))
    hit = F.exists("terms", lambda q: F.lower(F.col("tok")).startswith(q)).cast("int")
    w_all = Window.partitionBy("query", "slug")
    w_slide = Window.partitionBy("query", "slug").orderBy("pos").rowsBetween(0, width - 1)
    scored = (toks.withColumn("_hit", hit)
              .withColumn("_n", F.count(F.lit(1)).over(w_all))
              .withColumn("matches", F.sum("_hit").over(w_slide))
              .filter((F.col("pos") <= F.greatest(F.col("_n") - width, F.lit(0)))))
    best = scored.groupBy("query", "slug").agg(
        F.max(F.struct("matches", "pos")).alias("_b"))
    words = toks.select("query", "slug", "pos", "tok")
    snippet = (words.join(best, ["query", "slug"])
               .filter((F.col("pos") >= F.col("_b.pos")) & (F.col("pos") < F.col("_b.pos") + width))
               .groupBy("query", "slug", F.col("_b.pos").alias("start"), F.col("_b.matches").alias("matches"))
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "tok"))),
                                             lambda x: x["tok"]), " ").alias("snippet")))
    return snippet.select("query", "slug", F.col("start").cast("int"), F.col("matches").cast("int"),
                          "snippet")
