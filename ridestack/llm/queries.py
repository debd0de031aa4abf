"""The text operators with production settings over a folder's tables.

Each function takes ``(spark, folder)``, reads its whole table and returns one
row for each document (or page, or packed piece), with digests in place of
long texts and id lists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestack.llm import credentials, exact_duplicates, near_duplicates, packing, phrases, quality_classifier
from ridestack.llm import quality_rules, repeated_passages, token_alignment, token_encoding, toxicity, url_rules, web_archives
from ridestack.sources.tables import read_table
from ridestack.sources.workspace import ensure_checkpoint_dir, new_run_dir

#: URL rules as host and path, each with its verdict.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return read_table(spark, folder, "documents")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under the model of documents labelled good, and whether it is kept."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return quality_classifier.classify_quality(_documents(spark, folder), trusted)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _documents(spark, folder)
    network = toxicity.learn_toxicity(documents, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in repeated passages, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_documents(spark, folder), _tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = token_encoding.encode_documents(_documents(spark, folder), ranks)
    return token_encoding.decode_documents(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = credentials.find_credentials(_documents(spark, folder))
    listed = "array_join(transform({}, x -> x.kind || ':' || x.start || ':' || x.end), ',')"
    by_pattern = f"filter(spans, x -> x.kind != '{credentials.LEARNED}')"
    return found.select(
        "doc_id",
        *[
            F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}")
            for kind in credentials.PATTERNS
        ],
        F.sha2(F.expr(listed.format(by_pattern)), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one kept."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that is kept of all with an equal text."""
    return exact_duplicates.exact_duplicates(_documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies pair up in every document, with a digest of the aligned groups."""
    paths = _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.align_tokenizers(_documents(spark, folder), *paths).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )


def best_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(_documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archives it was written to; payloads are measured anew."""
    ensure_checkpoint_dir(spark)
    archives = web_archives.write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "web-archives"))
    stored = F.col("payload").isNotNull()
    return web_archives.read_archives(archives).select(
        "page_id",
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, web_archives.payload_digest("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
