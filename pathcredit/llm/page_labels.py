"""Labels of web pages by what they show: poor text, or words that spam pages use.

The visible text of a page is judged by the document quality rules.  A page is
bad if they reject it, or if spam words stand in its url; it is good otherwise.
Everything is a column expression in one pass over the pages.

Defined results: a null or empty page shows no text, which says nothing about
its quality, so only its url counts; unclosed scripts and comments reach to the
page's end; repeated rows are labelled alike; an empty table gives an empty
result.  Only the named columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.llm import quality

# Whole words in urls that mark a page as spam.
SPAM_TERMS = ("spam", "casino", "pills", "bets", "viagra", "payday", "jackpot")

_UNSEEN = r"(?is)<(script|style|noscript|template)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|title|blockquote|pre)\b[^<>]*>"
_TAGS = r"<[^<>]*>|&(?:[A-Za-z]+|#[0-9A-Za-z]+);"


def visible_text(html: Column) -> Column:
    """The text between the tags, with block elements on lines of their own and character references left out."""
    shown = F.regexp_replace(html, _UNSEEN, " ")
    return F.regexp_replace(F.regexp_replace(shown, _BREAKS, "\n"), _TAGS, " ")


def has_spam_words(url: Column) -> Column:
    return F.lower(F.coalesce(url, F.lit(""))).rlike(f"(?<![a-z0-9])({'|'.join(SPAM_TERMS)})(?![a-z0-9])")


def label_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: page_id, url, poor_text, spam_words and bad."""
    shown = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), visible_text(F.col(html)).alias("text"))
    judged = quality.judge(shown, name="measures")
    poor = (F.col("measures.n_words") > 0) & ~F.col("measures.kept")
    labelled = judged.select("page_id", "url", poor.alias("poor_text"), has_spam_words(F.col("url")).alias("spam_words"))
    return labelled.withColumn("bad", F.col("poor_text") | F.col("spam_words"))
