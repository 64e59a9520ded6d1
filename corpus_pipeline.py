"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.llm import (
    bpe,
    language,
    near_duplicates,
    packing,
    queries,
    repeats,
    secret_scan,
)
from invoice_chaser.llm.frames import Workspace
from invoice_chaser.session import apply_defaults


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty, contains no letters, or has no majority language.

    The model is trained on the documents' own `lang` labels. If there are none, every text with a letter is kept.
    Long texts are not truncated. Duplicate rows are kept or dropped together, and a null id or label
    does not affect the outcome.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    apply_defaults(spark)
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one copy of duplicate rows.

    Texts are compared in full. Rows with null or empty text, or a null id, never match as near-duplicates.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    apply_defaults(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 200 bytes. All rows are kept, even if their text becomes empty.

    Removing a substring could hide a credential from the secret scan, so modified texts are redacted here.
    Long texts are searched in full, null texts stay null, and each duplicate row counts as an occurrence.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    apply_defaults(spark)
    return repeats.remove_repeats(
        docs, before_cut=secret_scan.mask_secrets, after_cut=secret_scan.redact_masks
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, including any formed by substring removal. All rows are kept.

    Long texts are scanned in full, null and empty texts are unchanged, and duplicate rows are redacted identically.
    Other columns pass through regardless of name, and empty input produces empty output.
    """
    apply_defaults(spark)
    return secret_scan.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return the segments with their ids and checksums.

    A null or empty text yields only the end-of-document token, long texts span multiple sequences,
    and duplicate rows are each packed.
    Other columns are ignored regardless of name, and empty input produces no segments.
    """
    apply_defaults(spark)
    codec = bpe.Codec.named(queries.TOKENIZER_FILE)
    return queries.with_checksums(
        packing.pack(docs, codec, end_id=queries.END_OF_DOCUMENT)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        current_workspace = Workspace(spark)
        with previous_workspace:
            docs = current_workspace.keep(stage(spark, docs, sf_dir))
        previous_workspace = current_workspace
    return docs
