"""The operators applied to whole tables of a folder: each a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.llm import mixing, near_duplicates, packing, phrases, quality, secrets, sharding, top_k, urls, warc
from sparksynth.llm.tables import words
from sparksynth.session import new_folder, table

#: Hosts and paths that are let in or kept out whatever the address says.
LISTED = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
SOURCE_WEIGHTS = (5, 2, 1)


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets, with counts of the three kinds that have no check sum."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_joined(plain), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address is allowed: by the listed hosts and paths, or else by its words."""
    url = F.col("url")
    pages = table(spark, data_dir, "pages").select("page_id", urls.host(url).alias("host"), urls.path(url).alias("path"),
                                                   urls.term_counts(url).alias("terms"))
    pages = pages.withColumn("rule", urls.listed(F.col("host"), F.col("path"), LISTED))
    return pages.select("page_id", "host", "path", "rule", urls.verdict(F.col("rule"), F.col("terms"), LISTED).alias("verdict"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives in a new folder, as the archives give it back."""
    path = new_folder(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and the one document kept of each."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 in turn and is half as large again as
    all documents."""
    docs = table(spark, data_dir, "documents")
    rows, schedule = mixing.mix(docs, F.size(words(F.col("text"))), SOURCE_WEIGHTS, share=1.5)
    return mixing.words_taken(rows, schedule).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base limits, and whether the weighed votes of the rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    m = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.judge_quality(docs, keep_text=False).select("row.doc_id", *[f"measures.{x}" for x in m], "base_failed",
                                                               "kept", "chance")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence, and the place in it, of every piece of every document; sizes are in words."""
    docs = table(spark, data_dir, "documents")
    return packing.pack_texts(docs, F.size(words(F.col("text"))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all vectors for every 20th id."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", top_k.whole_parts(F.col("embedding")).alias("terms"))
    return top_k.top_k(vectors, F.col("vec_id") % 20 == 0)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, of 40 with equal bytes, words and rows, and its place there."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", (F.octet_length(text) + 16).cast("long").alias("size"),
                                                      F.crc32(text).alias("text_crc32"))
    out = sharding.balanced_shards(docs, F.col("text"), 40, ["doc_id", "size", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                      F.lit(None).cast("int").alias("grown_shard"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.collocations(table(spark, data_dir, "documents").select("lang", "text"))
