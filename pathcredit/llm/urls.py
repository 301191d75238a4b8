"""Url filtering by host rules and a tree of path templates.

Rules decide first.  The other urls are judged by templates: per host, the
path's segments form a tree that is built level by level, down to the deepest
one that can still split.  A segment keeps a branch of its own only if its
labelled pages differ significantly from those of its siblings; all others merge
into the wildcard ``*``, which also absorbs ids, dates and slugs.  A template
whose smoothed share of bad pages is high is rejected.

Urls are first added up per distinct branch.  Keys that hold a large part of the
rows, such as the host of a third of all pages, are looked up in a broadcast table
instead of a shuffle, so their rows stay where they are.  There can only be
``HEAVY_KEYS`` of them, whatever the input's size.

Each level is stored, so a lost executor costs one level at most.

Defined results: a null url, or one without ``://``, has an empty host and
path, fits no rule and is judged with its like; repeated rows are judged
alike; an empty table gives an empty result.  Only the id, url and label
columns are read, so other columns cannot clash.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.lineage import stored
from pathcredit.llm.page_labels import has_spam_words

BLOCK, ALLOW = "block", "allow"

# A key is heavy if it holds more than this fraction of all rows: 1 / HEAVY_KEYS.
HEAVY_KEYS = 1000


def url_host(url: Column) -> Column:
    found = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of the longest rule that fits and its verdict; null if none fits.

    ``rules`` pairs a verdict with ``host/path``.  A rule fits its host and
    all subdomains of it if the path starts with the rule's path.
    """
    chain = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chain = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chain)
    return chain


def _similar(bad: Column, labelled: Column, all_bad: Column, all_labelled: Column, prior: tuple[float, float]) -> Column:
    """Squared z-score of two smoothed shares: a branch against its siblings."""
    a, b = prior
    n1, n2 = labelled + a + b, all_labelled - labelled + a + b
    x1, x2 = bad + a, all_bad - bad + a
    pooled = (x1 + x2) / (n1 + n2)
    return F.pow(x1 / n1 - x2 / n2, F.lit(2)) / (pooled * (1 - pooled) * (1 / n1 + 1 / n2))


def _look_up(rows: DataFrame, table: DataFrame, keys: Sequence[str], total: int) -> DataFrame:
    """Adds the columns of ``table``, which has one row per key, to ``rows``; null where it has none.

    The table's column ``size`` says how many of the ``total`` rows have the key.
    """
    is_heavy = F.col("size") * HEAVY_KEYS > total
    values = [c for c in table.columns if c not in (*keys, "size")]
    found = F.struct(*values)
    heavy = table.filter(is_heavy).select(*keys, found.alias("heavy"))
    light = table.filter(~is_heavy).select(*keys, F.lit(0).cast("bigint").alias("spread"), found.alias("light"))
    rows = rows.join(F.broadcast(heavy), list(keys), "left")
    # Rows that are served already match nothing more, so they may be dealt out evenly.
    spread = F.when(F.col("heavy").isNull(), F.lit(0)).otherwise(F.xxhash64(*rows.drop("heavy").columns))
    rows = rows.withColumn("spread", spread)
    rows = rows.join(light, [*keys, "spread"], "left").withColumn("found", F.coalesce("heavy", "light"))
    return rows.select("*", *[F.col(f"found.{c}").alias(c) for c in values]).drop("heavy", "light", "spread", "found")


def path_templates(branches: DataFrame, prior: tuple[float, float], min_z: float, min_labelled: int) -> DataFrame:
    """The template of each of the ``branches``, which have columns host, segments, labelled and bad.

    Returns the branches with the column template instead of host and segments.
    """
    n_segments = F.size("segments")
    tree = branches.withColumn("template", F.col("host"))
    done, level = [], 0
    while True:
        done.append(tree.filter(n_segments <= level))
        tree = tree.filter(n_segments > level)
        # A template with too few labelled pages below it cannot split any more.
        can_split = tree.groupBy("template").agg(F.sum("labelled").alias("n")).filter(F.col("n") >= min_labelled)
        if can_split.isEmpty():
            rest = F.array_join(F.array_repeat(F.lit("/*"), n_segments - level), "")
            done.append(tree.withColumn("template", F.concat("template", rest)))
            break
        tree = stored(_next_level(tree, done[-1], level, prior, min_z, min_labelled))
        level += 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    return whole.drop("host", "segments")


def _next_level(
    tree: DataFrame, ended: DataFrame, level: int, prior: tuple[float, float], min_z: float, min_labelled: int
) -> DataFrame:
    """Adds the segment at ``level``, or a wildcard, to the templates of ``tree``; pages that ended above count as siblings."""
    tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
    nodes = tree.groupBy("template", "segment").agg(
        F.sum("labelled").alias("n"), F.sum("bad").alias("x"), F.count(F.lit(1)).alias("size")
    )
    siblings = nodes.select("template", "n", "x").unionByName(ended.select("template", F.col("labelled").alias("n"), F.col("bad").alias("x")))
    parents = siblings.groupBy("template").agg(F.sum("n").alias("all_n"), F.sum("x").alias("all_x"))
    own = _similar(F.col("x"), F.col("n"), F.col("all_x"), F.col("all_n"), prior) >= min_z**2
    # Few segments have enough labelled pages, so the join with their parents is small.
    kept = nodes.filter(F.col("n") >= min_labelled).join(parents, "template").filter(own)
    total = tree.count()
    heavy = nodes.filter(F.col("size") * HEAVY_KEYS > total)
    marked = kept.select("template", "segment", "size", F.lit(True).alias("own"))
    others = heavy.join(marked, ["template", "segment"], "left_anti").select("template", "segment", "size", F.lit(False).alias("own"))
    tree = _look_up(tree, marked.unionByName(others), ["template", "segment"], total)
    step = F.when(F.col("own"), F.col("segment")).otherwise("*")
    return tree.withColumn("template", F.concat("template", F.lit("/"), step)).drop("own", "segment")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    page_id: str = "page_id",
    url: str = "url",
    bad: Column | None = None,
    prior: tuple[float, float] = (1.0, 3.0),
    min_z: float = 3.0,
    min_labelled: int = 5,
    max_bad: float = 0.5,
) -> DataFrame:
    """One row per page: its id, host, path, rule, verdict, template and the template's bad share.

    ``bad`` labels a page true or false, or null where nothing is known; by
    default urls with spam words are bad, and all others are good unless a rule
    blocks them.
    A segment needs ``min_labelled`` labelled pages for a branch of its own.
    ``prior`` holds the bad and good pages that every template is taken to have
    besides its own.
    """
    rows = pages.select(
        F.col(page_id).alias("page_id"),
        F.col(url).alias("url"),
        (F.lit(None).cast("boolean") if bad is None else bad).alias("bad_page"),
    )
    rows = rows.select("page_id", "url", "bad_page", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rows = rows.withColumn("decided", longest_rule(F.col("host"), F.col("path"), rules))
    if bad is None:
        blocked = F.coalesce(F.col("decided.verdict") == BLOCK, F.lit(False))
        rows = rows.withColumn("bad_page", F.when(has_spam_words(F.col("url")), True).when(~blocked, False))
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = rows.withColumn("segments", segments).withColumn("branch", F.concat_ws("/", "host", "segments"))
    branches = stored(
        rows.groupBy("branch", "host", "segments").agg(
            F.count("bad_page").alias("labelled"), F.count(F.when(F.col("bad_page"), 1)).alias("bad"), F.count(F.lit(1)).alias("pages")
        )
    )
    n_branches, n_pages = branches.agg(F.count(F.lit(1)), F.coalesce(F.sum("pages"), F.lit(0))).first()
    tree = path_templates(branches, prior, min_z, min_labelled)
    purity = tree.groupBy("template").agg(
        ((F.sum("bad") + prior[0]) / (F.sum("labelled") + sum(prior))).alias("bad_share"), F.count(F.lit(1)).alias("size")
    )
    judged = _look_up(tree.select("branch", "template", F.col("pages").alias("size")), purity, ["template"], n_branches)
    return _look_up(rows.drop("bad_page", "segments"), stored(judged), ["branch"], n_pages).select(
        "page_id",
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", F.when(F.col("bad_share") >= max_bad, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "template",
        "bad_share",
    )
