"""Searching the notes, resolving links by strategy, and bringing a stored index up to date."""

from __future__ import annotations

import datetime as dt
from cuadra.operators.corpus import indexes as X
from cuadra.plans import corpus

T = dt.datetime(2025, 3, 1, 12, 0)


def notes(spark, rows):
    return spark.createDataFrame([(p, t, T) for p, t in rows], "path string, text string, modified timestamp")


def test_search_uses_the_fields_that_the_query_asks_for(spark):
    terms = spark.createDataFrame([
        ("costes", "title", "a", 0, 1), ("costes", "content", "b", 4, 1), ("costes", "content", "c", 2, 1),
        ("costes", "tags", "d", 0, 1), ("costes-fijos", "tags", "c", 1, 1), ("luz", "content", "b", 9, 1),
        ("luz", "content", "c", 7, 1)], "term string, field string, slug string, first_pos int, count long")
    hits = X.search_hits(terms, X.parse_queries(spark, ["coste", "costes lu", "#costes", "#costes luz", "#falta luz", ""]))
    assert {(r["query"], r["field"], r["rank"], r["slug"]) for r in hits.collect()} == {
        ("coste", "title", 1, "a"), ("coste", "content", 1, "c"), ("coste", "content", 2, "b"),
        ("costes lu", "content", 1, "c"), ("costes lu", "content", 2, "b"),
        ("#costes", "tags", 1, "d"), ("#costes", "tags", 2, "c"),
        ("#costes luz", "content", 1, "c")}


def test_updates_derive_the_affected_notes_again(spark, tmp_path):
    before = notes(spark, [("a.md", "uno [[plan]]"), ("b.md", "dos"), ("x/plan.md", "tres"), ("c.md", "igual [[b]]"),
                           ("d.md", "[[lista]] [[x/plan]]"), ("y/lista.md", ""), ("z/lista.md", "")])
    events = spark.createDataFrame([
        (1, "b.md", "change", T, "---\ndraft: true\n---\ndos"), (2, "y/plan.md", "add", T, "nuevo"),
        (3, "z/lista.md", "delete", T, None)], "event_id long, path string, kind string, ts timestamp, text string")
    root = str(tmp_path / "index")
    corpus.store_index(before, root)
    changes = {r["slug"]: (r["cambio"], r["campos"]) for r in corpus.update_index(spark, before, events, root).collect()}
    # "a" links by a name that two notes share now, "d" by one that only one note still has.
    assert changes == {"a": ("cambiada", ["links"]), "b": ("retirada", []), "y/plan": ("nueva", []),
                       "d": ("cambiada", ["links"]), "z/lista": ("retirada", [])}
    after = corpus.apply_changes(before, events)
    full = {r["slug"]: r for r in corpus.content_index_from(corpus.docs_from(after)).collect()}
    assert {r["slug"]: r for r in spark.read.parquet(root + "/index").collect()} == full
    assert corpus.update_index(spark, after, events, root).count() == 0
    names = spark.read.parquet(root + "/names")
    assert corpus.affected_notes(after, after, events.select("path").limit(0), names).count() == 0


def test_stored_index_is_searched_by_ranges(spark, tmp_path):
    index = spark.createDataFrame([
        ("a", "Costes fijos", ["luz"], "coste de la luz"), ("b", "Otros", ["costes"], "costas costes"), ("c", "", [], "")],
        "slug string, title string, tags array<string>, content string")
    corpus.store_search(index, str(tmp_path))
    asked = ["coste", "#costes", "#luz coste la", "zz"]
    parsed = X.parse_queries(spark, asked)
    terms = X.stored_terms(spark, str(tmp_path / "search_index"), parsed)
    plan = terms._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(term,coste)" in plan and "StringStartsWith(term,costes)" not in plan
    got = corpus.search(spark, str(tmp_path), asked).collect()
    assert sorted(got) == sorted(X.search_hits(X.search_index(index), parsed).collect()) and len(got) == 5
    assert [r["snippet"] for r in corpus.search_previews(spark, str(tmp_path), ["costas"]).collect()] == ["costas costes"]


def test_pages_are_stale_through_nested_embeds(spark):
    before = notes(spark, [("a.md", "![[b]]"), ("b.md", "![[c#X]]"), ("c.md", "uno"), ("d.md", "![[e]]"), ("e.md", "![[d]]"),
                           ("f.md", "![[plan]]"), ("x/plan.md", ""), ("g.md", "```![[c]]```"), ("h.md", "![[f]] ![[a]]"),
                           ("i.md", "![[nuevo]] ![[#Z]]")])
    events = spark.createDataFrame([
        (1, "c.md", "change", T, "dos"), (2, "y/plan.md", "add", T, ""), (3, "d.md", "change", T, "![[e]]"),
        (4, "nuevo.md", "add", T, "![[i]]"), (5, "x/plan.md", "change", T, "")],
        "event_id long, path string, kind string, ts timestamp, text string")
    after = corpus.apply_changes(before, events)
    assert dict(corpus.stale_after(before, after).collect()) == {
        "c": 0, "b": 1, "a": 2, "f": 0, "h": 1, "y/plan": 0, "nuevo": 0, "i": 0}
    assert corpus.stale_after(after, corpus.apply_changes(after, events)).isEmpty()
