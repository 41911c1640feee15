"""Notes corpus derivations on small made-up notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cuadra.operators.corpus import documents as D
from cuadra.operators.corpus import indexes as X
from cuadra.operators.corpus.embeds import embeds_resolved
from cuadra.plans.corpus import apply_changes

T = dt.datetime(2025, 3, 1, 12, 0, 0)


def notes(spark, items):
    return spark.createDataFrame([(p, t, T) for p, t in items], "path string, text string, modified timestamp")


def test_slug_vectors(spark):
    paths = ["ventas/_index.md", "cierre de marzo.md", "I&D/plan #2.md", "iva 21%.md",
             "private/x.md", "a/.obsidian/y.md", "templates/t.md"]
    d = D.document_slugs(notes(spark, [(p, "") for p in paths]))
    got = {r["path"]: (r["slug"], r["base"]) for r in d.collect()}
    assert got == {
        "ventas/_index.md": ("ventas/index", "index"),
        "cierre de marzo.md": ("cierre-de-marzo", "cierre-de-marzo"),
        "I&D/plan #2.md": ("I-and-D/plan-2", "plan-2"),
        "iva 21%.md": ("iva-21-percent", "iva-21-percent"),
    }


def test_front_matter_dates_and_summary(spark):
    text = ("---\ntitle: Hola\ntags: ventas, Calidad Datos,ventas\naliases: [uno, dos]\n"
            "draft: \"true\"\ndate: 2025-02-30\nmodified: 2025-07-21T10:00:00Z\npublished: 11/09/2025\n"
            "---\n# Título\nPrimera frase. Segunda frase!\n```\n[[no]]\n```\n[[dest|alias]] y [t](u).\n")
    d = D.document_slugs(notes(spark, [("n/a.md", text), ("n/b.md", "sin cabecera ^id1")]))
    m = {r["slug"]: r for r in D.document_metadata(d).collect()}
    assert m["n/a"]["title"] == "Hola" and m["n/a"]["has_header"] is True
    assert m["n/a"]["tags"] == ["ventas", "Calidad-Datos"]
    assert m["n/a"]["aliases"] == ["uno", "dos"]
    assert m["n/a"]["draft"] is True and m["n/b"]["draft"] is False
    assert m["n/b"]["title"] == "b" and m["n/b"]["has_header"] is False
    dates = {r["slug"]: r for r in D.document_dates(D.document_metadata(d)).collect()}
    assert dates["n/a"]["created"] == dt.datetime(2026, 2, 1)          # invalid day -> now
    assert dates["n/a"]["modified"] == dt.datetime(2025, 7, 21, 10, 0)
    assert dates["n/a"]["published"] == dt.datetime(2025, 11, 9)
    assert dates["n/b"]["created"] == T and dates["n/b"]["published"] == dt.datetime(2026, 2, 1)
    s = {r["slug"]: r for r in D.document_summaries(D.document_metadata(d)).collect()}
    assert s["n/a"]["plain"] == "Título Primera frase. Segunda frase! alias y t."
    assert s["n/a"]["description"] == "Título Primera frase. Segunda frase! alias y t."
    assert s["n/b"]["plain"] == "sin cabecera"


def test_description_keeps_whole_sentences_within_limit(spark):
    long = " ".join(["Frase número %d con algo de texto." % i for i in range(20)])
    d = D.document_slugs(notes(spark, [("d.md", long), ("e.md", "x" * 400)]))
    s = {r["slug"]: r["description"] for r in D.document_summaries(D.document_metadata(d)).collect()}
    assert len(s["d"]) <= 150 and s["d"].endswith(".")
    assert s["e"] == "x" * 300 + "..."


def test_outline_anchors_and_depth(spark):
    text = "# Uno\n## Dos\n## Dos\n#### Hondo\n```\n# no\n```\n### Tres ñ!\n"
    d = D.document_slugs(notes(spark, [("o.md", text), ("p.md", "# Solo\n")]))
    got = [(r["pos"], r["depth"], r["text"], r["anchor"])
           for r in D.document_outline(d).orderBy("slug", "pos").collect()]
    assert got == [(1, 0, "Uno", "uno"), (2, 1, "Dos", "dos"), (3, 1, "Dos", "dos-1"),
                   (4, 2, "Tres ñ!", "tres-ñ")]


def test_tags_with_parents_and_folders(spark):
    items = [("f/a.md", "---\ntags: [x/y]\n---\ntexto #inline #2025 `#c` %% #oculto %%"),
             ("f/b.md", "#x otra"), ("f/sub/c.md", ""), ("f/_index.md", ""), ("f/a10.md", ""),
             ("f/a2.md", "")]
    d = D.document_slugs(notes(spark, items))
    m = D.document_metadata(d)
    tags = {r["tag"]: (r["n"], r["notes"]) for r in X.tag_index(D.with_dates(m)).collect()}
    assert tags["x"][0] == 2 and tags["x/y"] == (1, ["f/a"]) and tags["inline"][0] == 1
    assert "2025" not in tags and "oculto" not in tags
    folders = {r["folder"]: r for r in X.folder_index(D.document_dates(m)).collect()}
    assert folders["f"]["children"] == ["sub", "a", "a2", "a10", "b"]
    assert folders["f"]["notes"] == 4 and folders["f"]["folders"] == 1
    assert folders["f/sub"]["parent"] == "f" and folders["f/sub"]["depth"] == 2


def test_changes_last_event_wins(spark):
    corpus = notes(spark, [("a.md", "old a"), ("b.md", "old b"), ("c.md", "old c")])
    ev = spark.createDataFrame([
        (1, "a.md", "change", T + dt.timedelta(hours=2), "new a"),
        (2, "a.md", "delete", T + dt.timedelta(hours=1), None),      # late but older
        (3, "b.md", "delete", T + dt.timedelta(hours=1), None),
        (3, "b.md", "delete", T + dt.timedelta(hours=1), None),      # exact repeat
        (4, "d.md", "add", T, "new d"),
    ], "event_id long, path string, kind string, ts timestamp, text string")
    out = {r["path"]: r["text"] for r in apply_changes(corpus, ev).collect()}
    assert out == {"a.md": "new a", "c.md": "old c", "d.md": "new d"}


def test_embeds_resolve_note_block_and_section(spark):
    target = "intro\n# A\nuno ^blk1\n## A1\ndentro\n# B\nfuera\n"
    src = "![[t]] ![[t#^blk1]] ![[t#A]] ![[t#A1]] ![[t#B]] ![[falta#x]] ![[n/t#^blk1]] ![[../n/t#A1]]"
    d = D.document_slugs(notes(spark, [("n/t.md", target), ("n/s.md", src)]))
    got = {r["pos"]: (r["kind"], r["resolved"], r["content"])
           for r in embeds_resolved(d).filter(F.col("slug") == "n/s").collect()}
    assert got[1] == ("note", "n/t", target)
    assert got[2] == ("block", "n/t", "uno")
    assert got[3] == ("section", "n/t", "# A\nuno ^blk1\n## A1\ndentro")
    assert got[4] == ("section", "n/t", "## A1\ndentro")
    assert got[5] == ("section", "n/t", "# B\nfuera\n")
    assert got[6][1] is None and got[6][2] is None
    assert got[7] == got[2] and got[8] == got[4]


def test_embeds_inside_embedded_notes(spark):
    texts = {"a": "![[b]]", "b": "B ![[c#X]] y ![[falta]] ```![[c]]```", "c": "no\n# X\nfin ![[d]]![[d]]", "d": "D",
             "e": "E ![[f|alias]]", "f": "F ![[e]]", "g": "![[g]] ![[h#Uno]]", "h": "# Uno\n1 ![[h#Dos]]\n# Dos\n2 ![[h#Uno]]"}
    d = D.document_slugs(notes(spark, [(f"{n}.md", t) for n, t in texts.items()]))
    got = {(r["slug"], r["pos"]): r["content"] for r in embeds_resolved(d).collect()}
    assert got["a", 1] == "B # X\nfin DD y ![[falta]] ```![[c]]```"
    assert got["b", 1] == "# X\nfin DD" and got["b", 2] is None and got["c", 1] == got["c", 2] == "D"
    # Notes that embed each other, or themselves, end in a link.
    assert got["e", 1] == "F [[e]]" and got["f", 1] == "E [[f|alias]]"
    assert got["g", 1] == "[[g]] # Uno\n1 # Dos\n2 [[h#Uno]]" and got["g", 2] == "# Uno\n1 # Dos\n2 [[h#Uno]]"


def test_numbers_of_any_length_sort_by_value(spark):
    names = ["n2", "n10", "n" + "9" * 45, "n1" + "0" * 45, "n007x"]
    rows = spark.createDataFrame([(n,) for n in reversed(names)], "name string")
    got = [r["name"] for r in rows.orderBy(X.natural_key(F.col("name"))).collect()]
    assert got == ["n2", "n007x", "n10", "n" + "9" * 45, "n1" + "0" * 45]
