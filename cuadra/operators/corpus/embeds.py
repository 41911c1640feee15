"""Text of embeds: a whole note, a ^block or a heading section, with the embeds inside it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadra.operators.corpus import links as L
from cuadra.operators.corpus.documents import COMMENT_RE, FENCE_RE, anchor_of, body_of
from cuadra.session import checkpoint

# Code and comments first, so that an embed inside them is passed over.
PIECE_RE = rf"(?:{FENCE_RE})|(?:{COMMENT_RE})|{L.EMBED_RE}"


def embeds_resolved(docs: DataFrame) -> DataFrame:
    """Every embed of the slugged notes with the text it shows.

    A section runs from its heading to the next heading of equal or higher
    level. Embeds within the text are replaced by what they show, as deep as
    they go. One that leads back to what is already being shown stays a plain
    link (``[[a]]`` for ``![[a]]``), and one without a text stays as
    it is written.
    """
    direct = checkpoint(_direct_texts(docs))
    return direct.join(_nested_texts(direct), ["slug", "pos"], "left").select(
        "slug", "pos", "target", "anchor", "kind", "resolved", F.coalesce("expanded", "content").alias("content"))


def _nested_texts(direct: DataFrame) -> DataFrame:
    """(slug, pos, expanded) of the embeds whose text has further embeds.

    Each such text is cut into pieces: plain text, and embeds that still have
    to be shown. A pass replaces every open embed by the pieces of its own
    text; ``place`` keeps their order and ``path`` what is being shown around
    them. The number of passes is the depth of nesting.
    """
    def name(part: str) -> Column:
        return F.concat(F.col(f"{part}.resolved"), F.lit("#"), F.col(f"{part}.part"))

    shown = F.col("resolved").isNotNull() & F.col("content").isNotNull()
    parts = direct.filter(shown).groupBy("resolved", "part").agg(F.min("content").alias("content"))
    meanings = direct.filter(shown).groupBy("slug", "target", "part_as_written").agg(
        F.min(F.struct("resolved", "part")).alias("leads"))
    pieces = checkpoint(_pieces(parts).join(
        meanings.withColumnRenamed("slug", "resolved"), ["resolved", "target", "part_as_written"], "left")
        .select(F.struct("resolved", "part").alias("of"), "i", "text", "leads"))
    nested = pieces.filter("leads IS NOT NULL").select("of").distinct()
    rows = (direct.filter(shown).select("slug", "pos", F.struct("resolved", "part").alias("of")).join(nested, "of", "left_semi")
            .select("slug", "pos", F.col("of").alias("leads"), F.array().cast("array<int>").alias("place"),
                    F.array(F.concat("slug", F.lit("#"))).alias("path")))
    done, open_ = [], checkpoint(rows)
    while not open_.isEmpty():
        step = (open_.withColumnRenamed("leads", "of").join(pieces, "of").select(
            "slug", "pos", F.concat("place", F.array("i")).alias("place"), "text", "leads",
            F.concat("path", F.array(name("of"))).alias("path")))
        step = checkpoint(step.withColumn("again", F.coalesce(F.array_contains("path", name("leads")), F.lit(False))))
        link = F.when(F.col("again"), F.substring("text", 2, 2 ** 31 - 1)).otherwise(F.col("text"))
        done.append(step.filter("leads IS NULL OR again").select("slug", "pos", "place", link.alias("text")))
        open_ = step.filter("leads IS NOT NULL AND NOT again").drop("again", "text")
    texts = reduce(DataFrame.unionByName, done, rows.select("slug", "pos", "place", F.lit("").alias("text")).limit(0))
    return texts.groupBy("slug", "pos").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "text"))), lambda p: p["text"]), "").alias("expanded"))


def _pieces(parts: DataFrame) -> DataFrame:
    """Each text as a row of pieces in order; an embed's piece has its ``target`` and ``part_as_written``."""
    found = F.regexp_extract_all("content", F.lit(PIECE_RE), F.lit(0))
    inner = F.regexp_extract_all("content", F.lit(PIECE_RE), F.lit(1))
    gaps = F.split("content", PIECE_RE, -1)
    none = F.lit(None).cast("string")
    both = F.transform(gaps, lambda gap, i: F.array(
        F.struct(gap.alias("text"), none.alias("embed")),
        F.struct(F.coalesce(F.get(found, i), F.lit("")).alias("text"), F.nullif(F.get(inner, i), F.lit("")).alias("embed"))))
    embed = F.col("p.embed")
    return parts.select("resolved", "part", F.posexplode(F.flatten(both)).alias("i", "p")).select(
        "resolved", "part", "i", "p.text", F.regexp_extract(embed, r"^([^#|]*)", 1).alias("target"),
        F.when(embed.contains("#"), F.regexp_extract(embed, r"#([^|]*)", 1)).otherwise("").alias("part_as_written"))


def _direct_texts(docs: DataFrame) -> DataFrame:
    """Every embed with the text that it names, as written in the note it leads to.

    Lookups are joins on (note, anchor), computed only for embedded notes' lines.
    """
    e = L.resolve_each(L.embeds(docs), docs.select("slug", "base"))
    kind = (F.when(F.col("anchor").isNull(), F.lit("note"))
            .when(F.col("anchor").startswith("^"), F.lit("block")).otherwise(F.lit("section")))
    e = e.withColumn("kind", kind)
    embedded = e.filter(F.col("exists")).select(F.col("resolved").alias("slug")).distinct()
    body = docs.join(embedded, "slug", "left_semi").select(
        "slug", F.posexplode(F.split(body_of(F.col("text")), "\n")).alias("ln", "line"))
    head = body.select("slug", "ln", "line",
                       F.length(F.regexp_extract("line", r"^(#{1,6}) ", 1)).alias("lvl"))
    heads = head.filter(F.col("lvl") > 0).withColumn(
        "anchor", anchor_of(F.trim(F.regexp_replace("line", r"^#{1,6} ", ""))))
    blocks = (head.select("slug", "ln", "line",
                          F.regexp_extract("line", r"\s\^([A-Za-z0-9-]+)\s*$", 1).alias("bid"))
              .filter(F.col("bid") != "")
              .groupBy("slug", "bid").agg(F.min(F.struct("ln", "line")).alias("_b"))
              .select("slug", F.concat(F.lit("^"), F.col("bid")).alias("anchor"),
                      F.regexp_replace("_b.line", r"\s\^[A-Za-z0-9-]+\s*$", "").alias("content")))
    # Each line lies in the section of the latest heading of level <= L before
    # it, when that heading has level exactly L. Windows run per note, in line
    # order, so a line is tagged with at most six enclosing sections.
    upto = Window.partitionBy("slug").orderBy("ln").rowsBetween(Window.unboundedPreceding, 0)
    tagged = head.select("slug", "ln", "line", *[
        F.last(F.when((F.col("lvl") > 0) & (F.col("lvl") <= lv), F.struct("ln", "lvl")), True)
        .over(upto).alias(f"_h{lv}") for lv in range(1, 7)])
    member = tagged.select("slug", "ln", "line", F.explode(F.array(*[
        F.when(F.col(f"_h{lv}.lvl") == lv, F.col(f"_h{lv}.ln")) for lv in range(1, 7)])).alias("start")) \
        .filter(F.col("start").isNotNull())
    first_head = heads.groupBy("slug", "anchor").agg(F.min("ln").alias("start"))
    sections = (member.join(first_head, ["slug", "start"])
                .groupBy("slug", "anchor").agg(F.array_join(F.transform(
                    F.array_sort(F.collect_list(F.struct("ln", "line"))), lambda x: x["line"]), "\n")
                    .alias("content")))
    whole = docs.join(embedded, "slug", "left_semi").select("slug", body_of(F.col("text")).alias("content"))
    looked_up = e.withColumn("_a", F.when(F.col("kind") == "section", anchor_of(F.col("anchor")))
                             .otherwise(F.col("anchor")))
    out = (looked_up
           .join(whole.select(F.col("slug").alias("resolved"), F.col("content").alias("_whole")),
                 "resolved", "left")
           .join(blocks.select(F.col("slug").alias("resolved"), F.col("anchor").alias("_a"),
                               F.col("content").alias("_block")), ["resolved", "_a"], "left")
           .join(sections.select(F.col("slug").alias("resolved"), F.col("anchor").alias("_a"),
                                 F.col("content").alias("_section")), ["resolved", "_a"], "left"))
    content = (F.when(F.col("kind") == "note", F.col("_whole"))
               .when(F.col("kind") == "block", F.col("_block")).otherwise(F.col("_section")))
    return out.select("slug", "pos", "target", "anchor", "kind",
                      F.when(F.col("exists"), F.col("resolved")).alias("resolved"), content.alias("content"),
                      F.coalesce("_a", F.lit("")).alias("part"), F.coalesce("anchor", F.lit("")).alias("part_as_written"))
