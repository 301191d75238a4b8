"""The package's operators applied to a folder of tables.

Every function takes (spark, folder), reads whole tables named
``<folder>/<table>.parquet`` and returns one row per document, piece, page or
conversation.  Texts are reported as sizes and SHA-256 digests, so results stay
small and comparable.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.functions.lineage import checkpoint_folder, stored
from pathcredit.llm import (
    decontamination,
    packing,
    page_labels,
    passages,
    phrases,
    quality,
    repeats,
    scoring,
    secrets,
    simhash,
    urls,
    warc,
)

SEQUENCE_LENGTH = 2048

# Host rules of the url filter.
URL_RULES = (
    (urls.BLOCK, "net/"),
    (urls.ALLOW, "example.net/en/"),
    (urls.BLOCK, "example.com/de/"),
    (urls.ALLOW, "org/fr/"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Documents scored by how much they resemble those labelled as good and not toxic."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return scoring.score(docs, labels.filter("quality = 1 AND toxic = 0").select("doc_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their fingerprint and the smallest id among their near-duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with the rule that decides their url, if any, and the verdict; the tree learns from what pages show."""
    labelled = page_labels.label_pages(read(spark, folder, "pages"))
    return urls.filter_urls(labelled, URL_RULES, bad=F.col("bad"))


def labelled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages labelled good or bad by their text and url, to judge a url filter by."""
    return page_labels.label_pages(read(spark, folder, "pages")).drop("url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the measures that the quality rules read, and the verdict."""
    judged = quality.judge(read(spark, folder, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col(f"quality_measures.{name}") for name in names])


def unique_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the long byte strings that occur more than once."""
    kept = repeats.unique_bytes(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the word passages that a document with a smaller id holds."""
    kept = passages.repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the secrets found in plain sight and in encoded parts."""
    found = read(spark, folder, "documents").select("doc_id", secrets.finds_of(F.col("text")).alias("found"))
    plain = F.col("found.plain")
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(secrets.KINDS) for x in (kind, i)])
    every = F.transform(F.concat(plain, "found.hidden"), lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"]))

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, secrets.KINDS),
        F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"),
        _listed(F.sort_array(every)).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of the documents' pieces in training sequences, with a checksum instead of the token ids."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer or default_tokenizer(), SEQUENCE_LENGTH)
    summed = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.place(summed, SEQUENCE_LENGTH)


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item."""
    return decontamination.find_contained(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives in the shared folder and read back, as the archives describe them."""
    spark.dataSource.register(warc.WarcSource)
    archives = f"{checkpoint_folder(spark)}/archives/{uuid.uuid4().hex}"
    records = warc.with_revisits(read(spark, folder, "pages"), "page_id", "url", F.col("html"))
    records.write.format("warc").mode("append").save(archives)
    return spark.read.format("warc").option("payload", "false").load(archives).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read(spark, folder, "documents"))
