"""Notes-corpus queries over a folder holding the ``notas`` and ``nota_cambios`` tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
same derivations also run over notes read straight from a folder of Markdown
files (see ``cuadra.sources.notes``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.corpus import documents as D
from cuadra.operators.corpus import indexes as X
from cuadra.operators.corpus import links as L
from cuadra.operators.cleaning import latest_per_key
from cuadra.operators.corpus.embeds import embeds_resolved
from cuadra.session import checkpoint, scratch_dir
from cuadra.sources.tables import read_table

EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
INDEX_SCHEMA = ("slug string, file_path string, title string, links array<string>, tags array<string>, "
                "content string, date timestamp, description string")
SEARCH_QUERIES = ["venta", "calidad datos", "#ventas", "#calidad cliente"]


def notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "notas")


def docs_from(notes_df: DataFrame) -> DataFrame:
    return D.document_slugs(notes_df)


def docs(spark, data_dir):
    return docs_from(notes(spark, data_dir))


def meta(spark, data_dir):
    return D.document_metadata(docs(spark, data_dir))


def document_slugs(spark, data_dir):
    return docs(spark, data_dir).select("path", "slug", "base")


def document_metadata(spark, data_dir):
    return meta(spark, data_dir).select("slug", "has_header", "title", "tags", "aliases", "draft",
                                        "publish", "description")


def published_flags(meta_df: DataFrame) -> DataFrame:
    return meta_df.select("slug", (~F.col("draft")).alias("keep_draft"),
                          F.col("publish").alias("keep_explicit"))


def published_documents(spark, data_dir):
    return published_flags(meta(spark, data_dir))


def document_dates(spark, data_dir):
    return D.document_dates(meta(spark, data_dir))


def document_summaries(spark, data_dir):
    return D.document_summaries(meta(spark, data_dir))


def reading_stats(spark, data_dir):
    return D.reading_stats(document_summaries(spark, data_dir))


def document_outline(spark, data_dir):
    return D.document_outline(docs(spark, data_dir))


def document_links(spark, data_dir):
    return L.document_links(docs(spark, data_dir))


def resolved_from(docs_df: DataFrame) -> DataFrame:
    return L.resolve_links(L.document_links(docs_df), docs_df.select("slug", "base"))


def resolved_links(spark, data_dir):
    return resolved_from(docs(spark, data_dir))


def links_by_strategy(spark, data_dir):
    d = docs(spark, data_dir)
    return L.links_by_strategy(L.document_links(d), d.select("slug"))


def backlinks(spark, data_dir):
    return L.backlinks(resolved_links(spark, data_dir))


def link_graph(spark, data_dir):
    return L.link_graph(resolved_links(spark, data_dir))


def graph_neighbourhood(spark, data_dir, depth: int = 2):
    d = docs(spark, data_dir)
    seeds = d.filter(F.col("slug").rlike(r"^[^/]+/index$")).select("slug")
    return L.neighbourhood(resolved_from(d), seeds, depth)


def tag_index(spark, data_dir):
    return X.tag_index(D.with_dates(meta(spark, data_dir)))


def folder_index(spark, data_dir):
    return X.folder_index(document_dates(spark, data_dir))


def published_rows(meta_df: DataFrame) -> DataFrame:
    """Published notes (draft filter) with dates and summaries attached."""
    return D.with_summary(D.with_dates(meta_df.filter(~F.col("draft"))))


def recent_documents(spark, data_dir):
    return X.recent_documents(published_rows(meta(spark, data_dir)))


def content_index_from(docs_df: DataFrame) -> DataFrame:
    m = D.document_metadata(docs_df)
    return X.content_index(published_rows(m), resolved_from(docs_df))


def write_content_index(index: DataFrame, out: str) -> None:
    """Write the index as JSON, one record per slug, and the list of addresses with their last change."""
    index.orderBy("slug").write.mode("overwrite").options(**EXACT_TIMES).json(os.path.join(out, "content_index"))
    (index.select("slug", F.concat(F.lit("/"), F.col("slug")).alias("url"), F.col("date").alias("lastmod"))
     .orderBy("slug").write.mode("overwrite").parquet(os.path.join(out, "sitemap")))


def read_content_index(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).options(**EXACT_TIMES).json(os.path.join(out, "content_index"))


def current_index(spark, data_dir):
    return content_index_from(docs(spark, data_dir))


def content_index(spark, data_dir):
    """The content index of the notes, after writing it and its list of addresses to a new folder."""
    out = scratch_dir(spark, "content-index")
    write_content_index(checkpoint(current_index(spark, data_dir)), out)
    return read_content_index(spark, out)


def alias_map(spark, data_dir):
    return X.alias_map(meta(spark, data_dir))


def search_index(spark, data_dir):
    return X.search_index(current_index(spark, data_dir))


def store_search(index: DataFrame, out: str) -> None:
    """Store what searches need: the terms in their order, and the text of each note for previews."""
    index = checkpoint(index.select("slug", "title", "tags", "content"))
    X.store_search_index(X.search_index(index), os.path.join(out, "search_index"))
    index.select("slug", "content").write.mode("overwrite").parquet(os.path.join(out, "search_texts"))


def search(spark: SparkSession, out: str, queries: list[str]) -> DataFrame:
    """Hits of some queries in a stored search index, reading only the ranges of terms that they ask for."""
    parsed = X.parse_queries(spark, queries)
    return X.search_hits(X.stored_terms(spark, os.path.join(out, "search_index"), parsed), parsed)


def search_previews(spark: SparkSession, out: str, queries: list[str]) -> DataFrame:
    """The best passage of each hit in the text of a note."""
    texts = spark.read.parquet(os.path.join(out, "search_texts"))
    return X.search_snippets(search(spark, out, queries), texts, X.parse_queries(spark, queries))


def _searchable(spark: SparkSession, data_dir: str) -> str:
    out = scratch_dir(spark, "search")
    store_search(current_index(spark, data_dir), out)
    return out


def search_hits(spark, data_dir, queries: list[str] = SEARCH_QUERIES):
    return search(spark, _searchable(spark, data_dir), queries)


def search_snippets(spark, data_dir, queries: list[str] = SEARCH_QUERIES):
    return search_previews(spark, _searchable(spark, data_dir), queries)


def resolve_embeds(spark, data_dir):
    """Every embed of the notes with the text it shows, embeds inside that text included."""
    return embeds_resolved(docs(spark, data_dir))


def apply_changes(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply add/change/delete events: the greatest (ts, event_id) per path decides.

    Exact repeated events collapse, the deciding event is chosen with a grouped
    max (partially aggregated per task), deletes remove the path, and paths
    without events keep their row.
    """
    events = changes.dropDuplicates()
    deciding = latest_per_key(events.select("path", "ts", "event_id", "kind", "text"),
                              ["path"], ["ts", "event_id"])
    untouched = corpus.join(deciding.select("path"), "path", "left_anti").select("path", "text", "modified")
    changed = deciding.filter(F.col("kind") != "delete").select(
        "path", "text", F.col("ts").alias("modified"))
    return untouched.unionByName(changed)


def corpus_change_apply(spark, data_dir):
    """The notes after their changes, as written to a new folder."""
    out = scratch_dir(spark, "updated-notes")
    apply_changes(notes(spark, data_dir), read_table(spark, data_dir, "nota_cambios")).write.parquet(out)
    return spark.read.parquet(out)


def stale_after(before: DataFrame, after: DataFrame) -> DataFrame:
    """(slug, pasos) of the notes whose shown text may differ between two states of the corpus.

    A note is stale by itself (0) if it is new, has another text or an embed
    that leads elsewhere; and so is, one step further each time, whatever
    embeds a stale note.
    """
    def state(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
        d = docs_from(corpus)
        texts = d.groupBy("slug").agg(F.array_sort(F.collect_list(F.sha2("text", 256))).alias("texts"))
        embeds = L.resolve_each(L.embeds(d).select("slug", "target").distinct(), d.select("slug", "base"))
        return texts, embeds.filter("resolved IS NOT NULL").select(
            "slug", "target", F.when(F.col("exists"), F.col("resolved")).alias("leads"))

    (old_texts, old_embeds), (new_texts, new_embeds) = state(before), state(after)
    new_embeds = checkpoint(new_embeds)
    rewritten = new_texts.join(old_texts.withColumnRenamed("texts", "old"), "slug", "left").filter(
        ~F.col("texts").eqNullSafe(F.col("old"))).select("slug")
    redirected = new_embeds.join(old_embeds.withColumnRenamed("leads", "old"), ["slug", "target"]).filter(
        ~F.col("leads").eqNullSafe(F.col("old"))).select("slug")
    stale = step = checkpoint(rewritten.unionByName(redirected).distinct().withColumn("pasos", F.lit(0)))
    users = new_embeds.filter("leads IS NOT NULL").select("slug", "leads").distinct()
    while not step.isEmpty():
        step = checkpoint(step.select(F.col("slug").alias("leads"), F.col("pasos") + 1).toDF("leads", "pasos")
                          .join(users, "leads").select("slug", "pasos").distinct()
                          .join(stale.select("slug"), "slug", "left_anti"))
        stale = checkpoint(stale.unionByName(step))
    return stale


def stale_pages(spark, data_dir):
    """Pages to build again after the note changes."""
    corpus = notes(spark, data_dir)
    return stale_after(corpus, apply_changes(corpus, read_table(spark, data_dir, "nota_cambios")))


def index_changes(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Slugs whose index record is new, gone or different, with the names of the differing columns."""
    values = [c for c in stored.columns if c != "slug"]
    old = stored.select("slug", F.struct(*values).alias("old"))
    new = current.select("slug", F.struct(*values).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    kind = (F.when(F.col("old").isNull(), F.lit("nueva")).when(F.col("new").isNull(), F.lit("retirada"))
            .when(F.size(differing) > 0, F.lit("cambiada")))
    both = old.join(new, "slug", "full").select("slug", kind.alias("cambio"), differing.alias("campos"))
    none = F.array().cast("array<string>")
    return both.filter(F.col("cambio").isNotNull()).select(
        "slug", "cambio", F.when(F.col("cambio") == "cambiada", F.col("campos")).otherwise(none).alias("campos"))


def store_index(corpus: DataFrame, root: str) -> None:
    """Store the content index of ``corpus``, and which notes link by which bare name."""
    docs_df = checkpoint(docs_from(corpus))
    content_index_from(docs_df).write.mode("overwrite").parquet(os.path.join(root, "index"))
    bare_names(docs_df).write.mode("overwrite").parquet(os.path.join(root, "names"))


def bare_names(docs_df: DataFrame) -> DataFrame:
    """(slug, name) of internal links without a folder; where these lead depends on other notes."""
    links = L.document_links(docs_df).filter("kind = 'internal'")
    return links.select("slug", L.named_path(F.col("target")).alias("name")).filter(
        (F.col("name") != "") & ~F.col("name").contains("/")).distinct()


def affected_notes(before: DataFrame, after: DataFrame, touched: DataFrame, names: DataFrame) -> DataFrame:
    """Slugs whose index record may change when the notes at the ``touched`` paths do.

    Besides these notes, that is every note with a link by a bare name that
    now means another note, because the name became unique or stopped being so.
    """
    moved = D.document_slugs(touched).select("slug", "base").distinct()

    def meaning(corpus: DataFrame, name: str) -> DataFrame:
        same_base = D.document_slugs(corpus.select("path")).join(moved.select("base").distinct(), "base", "left_semi")
        return L.unique_bases(same_base).withColumnRenamed("_by_base", name)

    changed = (meaning(before, "old").join(meaning(after, "new"), "t", "full")
               .filter(~F.col("old").eqNullSafe(F.col("new"))).select(F.col("t").alias("name")))
    return moved.select("slug").unionByName(names.join(changed, "name", "left_semi").select("slug")).distinct()


def update_index(spark: SparkSession, corpus: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Bring the index that ``store_index`` has stored for ``corpus`` up to date with note events; return what changed.

    Only notes that the events affect are derived again. Everything is
    complete in a scratch folder before the stored tables are replaced, so a
    run that stops can be repeated.
    """
    paths = {name: os.path.join(root, name) for name in ("index", "names")}
    stored, names = (spark.read.parquet(path) for path in paths.values())
    after = apply_changes(corpus, events)
    affected = checkpoint(affected_notes(corpus, after, events.select("path").distinct(), names))
    all_docs = docs_from(after)
    docs_df = checkpoint(all_docs.join(affected, "slug", "left_semi"))
    resolved = L.resolve_links(L.document_links(docs_df), all_docs.select("slug", "base"))
    fresh = checkpoint(X.content_index(published_rows(D.document_metadata(docs_df)), resolved))
    report = checkpoint(index_changes(stored.join(affected, "slug", "left_semi"), fresh))
    new = {"index": stored.join(affected, "slug", "left_anti").unionByName(fresh),
           "names": names.join(affected, "slug", "left_anti").unionByName(bare_names(docs_df))}
    for name, rows in new.items():
        rows.write.parquet(staged := scratch_dir(spark, f"new-{name}"))
        new[name] = spark.read.parquet(staged)
    for name, rows in new.items():
        rows.write.mode("overwrite").parquet(paths[name])
    return report


def corpus_reindex_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index of the notes, apply the note changes, and report the records that differ."""
    root = scratch_dir(spark, "content-index")
    store_index(notes(spark, data_dir), root)
    return update_index(spark, notes(spark, data_dir), read_table(spark, data_dir, "nota_cambios"), root)


def corpus_index_job(spark: SparkSession, notes_root: str, out: str) -> DataFrame:
    """Publish a notes folder: content index (JSON by slug) plus its side tables.

    Reads the folder recursively with ignore patterns, filters drafts, and
    writes the content index, a URL/last-modified listing, aliases, tags,
    folders, the link graph and the search index under ``out``. Every write
    replaces its folder, so running it again gives the same files.
    """
    from cuadra.sources.notes import scan_notes
    d = checkpoint(docs_from(scan_notes(spark, notes_root)))
    m = checkpoint(D.document_metadata(d))
    resolved = checkpoint(resolved_from(d))
    index = checkpoint(X.content_index(published_rows(m), resolved))
    write_content_index(index, out)
    X.alias_map(m).write.mode("overwrite").parquet(os.path.join(out, "aliases"))
    X.tag_index(D.with_dates(m)).write.mode("overwrite").parquet(os.path.join(out, "tags"))
    X.folder_index(D.document_dates(m)).write.mode("overwrite").parquet(os.path.join(out, "folders"))
    L.link_graph(resolved).write.mode("overwrite").parquet(os.path.join(out, "link_graph"))
    store_search(index, out)
    return read_content_index(spark, out)
