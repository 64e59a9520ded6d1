"""Predefined queries that each run one operator, with production settings, on a full table in a data directory.

The directory contains `documents`, `embeddings`, `labels` and `benchmark` as Parquet. When an operator returns
texts or token ids, the query reports their digests so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from invoice_chaser.llm import (
    bpe,
    byte_bpe,
    language,
    licences,
    packing,
    quality,
    repeats,
    secret_scan,
    top_k,
)
from invoice_chaser.llm.embedding_duplicates import cluster_embeddings
from invoice_chaser.llm.hard_negatives import MiningConfig, mine_hard_negatives
from invoice_chaser.llm.lexical_search import BM25Config, search_bm25
from invoice_chaser.llm.near_duplicates import cluster_near_duplicates
from invoice_chaser.llm.ranked_tokens import ID_TYPE, RankedTokens
from invoice_chaser.session import apply_defaults

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one third of the documents `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = language.fit_language_model(docs.filter(~is_held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        bpe.Codec.named(TOKENIZER_FILE, tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and a comma-separated list of all matched `licences`."""
    scanned = licences.scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "licence",
        "dice",
        array_join("matches.licence", ",").alias("licences"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one fifth of the labels `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every fiftieth vector, with a quantization step of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, 5, scale=256
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token id checksum."""
    codec = bpe.Codec.named(TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.pack(
        read_table(spark, data_dir, "documents"), codec, end_id=END_OF_DOCUMENT
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32` to the output of `packing.pack` and move the large `ids` column last."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return repeats.find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def byte_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded bytes."""
    tokenized = byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"),
        RankedTokens.read(RANK_FILE, tokenizer_dir),
    )
    return tokenized.select(
        "doc_id",
        (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_training_triplets` on the embeddings table, using its existing labels."""
    return build_training_triplets(read_table(spark, data_dir, "embeddings"))


def build_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine five positives for every hundredth vector, each with five negatives at 80 to 100% of its score.

    Uses a quantization step of 1/256.
    """
    config = MiningConfig(positives=5, negatives=5, min_percent=80)
    return mine_hard_negatives(
        vectors.filter(col("vec_id") % 100 == 0), vectors, config, scale=256
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, the likeliest sources of contamination."""
    items = read_table(spark, data_dir, "benchmark").select(
        col("item_id").alias("query_id"), "text"
    )
    matches = search_bm25(
        items,
        read_table(spark, data_dir, "documents"),
        10,
        BM25Config(saturation=8, length_percent=90),
    )
    return matches.withColumnRenamed("query_id", "item_id")


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of `doc_id` as a string. Null ids get no fold and are excluded from training."""
    return crc32(col("doc_id").cast("string")) % n_folds
