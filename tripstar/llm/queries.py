"""The operators applied to whole tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm import (
    language_id,
    lexical_search,
    license_scan,
    packing,
    quality_rules,
    ranked_bytes,
    sharding,
    simhash,
    token_alignment,
    token_counts,
    vector_search,
    warc,
    word_lexicon,
)
from tripstar.llm.common import stored, tokenizer_path
from tripstar.session import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SHARDS = 16


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_path(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds a 512-token context."""
    docs = table(spark, tables_dir, "documents")
    counts = token_counts.count_tokens(docs, tokenizer_path(BYTE_TOKENIZER))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = tokenizer_path(WORD_TOKENIZER)
    coded = word_lexicon.decode(word_lexicon.encode(table(spark, tables_dir, "documents"), path), path)
    spelled = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(spelled, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform shuffle of all documents into 16 shards of equal row counts."""
    placed = sharding.shard(table(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What new archives of all pages hold, read back from their records."""
    path = new_scratch_dir(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("url", "payload")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model fitted to the labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind each document's quality, and whether the rules keep it."""
    judged = quality_rules.judge(table(spark, tables_dir, "documents"))
    return judged.drop("text", "lang", "source", "n_chars")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement, notice and full text in the documents, with its place."""
    return license_scan.scan_licences(table(spark, tables_dir, "documents"))


def documents_for_benchmarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find texts that give its answers away."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)


def byte_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's ids in the multilingual byte-level vocabulary and of the bytes that they decode to."""
    path = tokenizer_path(BYTE_RANKS)
    coded = ranked_bytes.decode(ranked_bytes.encode(table(spark, tables_dir, "documents"), path), path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / ranked_bytes.TOKEN_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its pairs of tokens are."""
    aligned = token_alignment.align(table(spark, tables_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(aligned.withColumns({"groups_sha256": digest, "row_id": F.monotonically_increasing_id()}).drop("groups"), "aligned")
    rated = token_alignment.rate_links(rows, stored(token_alignment.link_counts(rows), "links"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
