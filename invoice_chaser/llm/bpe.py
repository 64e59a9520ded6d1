"""BPE encoding and decoding that matches the output of the `tokenizers` library.

Each task splits a batch of texts into words and then pre-tokens, encodes each distinct pre-token once
with `byte_pairs`, and reassembles the token ids. Nothing is cached between batches.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Tokenizer

from invoice_chaser.llm.arrays import (
    TokenizedTexts,
    iter_batch_ranges,
    flatten_lists,
    lengths_to_offsets,
    split_words,
)
from invoice_chaser.llm.byte_pairs import MergeTable, spelled_bytes
from invoice_chaser.llm.frames import select_id_and_text
from invoice_chaser.llm.tasks import SLICE_BYTES, Columns, map_partitions, map_texts

# Normalizers and split pattern for word-level tokenizers, which lowercase text and drop whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)

# Words of visible Latin characters, which are already normalized and behave the same in all Unicode versions.
_LATIN_WORD_PATTERN = r"^[!-~\x{A1}-\x{24F}]+$"

# This byte never occurs in valid UTF-8, so it distinguishes special tokens from ordinary pre-tokens.
_SPECIAL_TOKEN_MARKER = b"\xff"


class Codec:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    That library only handles normalization and pre-tokenization; merging and decoding use NumPy and Arrow.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _validate_tokenizer(config)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._by_words = _is_word_level(config)
        self._decodes_bytes = config["decoder"] is not None

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special_tokens = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        to_bytes = spelled_bytes if self._decodes_bytes else str.encode
        tokens = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        tokens |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)],
            pa.large_binary(),
        )

    @classmethod
    def named(cls, file_name: str, directory: str | None = None) -> "Codec":
        """Load a tokenizer from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(Path(directory or os.environ["TOKENIZER_DIR"], file_name))

    @property
    def n_ids(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode non-null texts as token ids. Special tokens in the text are recognized, but none are added."""
        text_offsets = np.arange(len(texts) + 1)
        words = (
            split_words(texts)
            if self._by_words
            else TokenizedTexts(text_offsets[:-1], texts, text_offsets)
        )
        pre_tokens = [
            _SPECIAL_TOKEN_MARKER + token.encode() for token in self._special_ids
        ]
        counts = []
        for word_pre_tokens in self._pieces(words.vocabulary):
            pre_tokens += word_pre_tokens
            counts.append(len(word_pre_tokens))

        n_special = len(self._special_ids)
        dict_encoded = pa.array(pre_tokens, pa.large_binary()).dictionary_encode()
        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()],
            pa.large_list(pa.int32()),
        )
        pre_token_ids = pa.concat_arrays(
            [special_ids, self.merges.encode(dict_encoded.dictionary[n_special:])]
        )
        word_ids = _concat_lists(
            pre_token_ids.take(dict_encoded.indices[n_special:]),
            lengths_to_offsets(counts),
        )
        return _concat_lists(word_ids.take(words.codes), words.offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode non-null lists of token ids to text, skipping unknown ids.

        If the tokenizer has no decoder, the raw token strings are joined with spaces.
        """
        ids, offsets = flatten_lists(id_lists)
        tokens = self._tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= self.n_ids)))
        if tokens.null_count:
            offsets = lengths_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        separator = pa.scalar(b"" if self._decodes_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, tokens), separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _pieces(self, words: pa.Array) -> Iterator[list[str] | list[bytes]]:
        """Yield the pre-tokens of each word. Merges never cross pre-token boundaries."""
        if not self._by_words:
            yield from map(self._pieces_of_any, words.to_pylist())
            return
        fast_path_mask = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
        for token in self._special_ids:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(words, token)
            )
        for word, use_fast_path in zip(
            np.asarray(words), np.asarray(fast_path_mask).tolist(), strict=True
        ):
            if use_fast_path:
                lowered = word.lower()
                yield (
                    [lowered]
                    if lowered.isalpha()
                    else _PRE_TOKEN_PATTERN.findall(lowered)
                )
            else:
                yield self._pieces_of_any(word)

    def _pieces_of_any(self, text: str) -> list[bytes]:
        pre_tokens = []
        for part in self._special_tokens.split(text):
            if part in self._special_ids:
                pre_tokens.append(_SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    spelled_bytes(pre_token)
                    for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pre_tokens


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Return `doc_id` and the token `ids` of each row's full text, including rows with duplicate or null ids.

    Null text is treated as empty and produces no token ids.
    """
    return map_texts(
        select_id_and_text(docs), lambda texts: [codec.encode(texts)], "ids array<int>"
    )


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `decoded`. Null lists and null token ids contribute no text."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, end in iter_batch_ranges(
                flatten_lists(batch["ids"])[1], SLICE_BYTES // 4
            ):
                yield batch["doc_id"][start:end], codec.decode(batch["ids"][start:end])

    ids = coalesce(array_compact("ids"), array()).alias("ids")
    return map_partitions(
        encoded.select(col("doc_id").cast("long"), ids),
        decode_partition,
        "doc_id long, decoded string",
    )


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode in one pass, returning each row's `doc_id`, token `ids` and `decoded` text."""

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    return map_texts(
        select_id_and_text(docs), encode_and_decode, "ids array<int>, decoded string"
    )


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(
        lists.offsets.to_numpy()[offsets], lists.values
    )


def _get_pre_tokenizers(config: dict) -> list[dict]:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _is_word_level(config: dict) -> bool:
    """Return whether the tokenizer processes each whitespace-delimited word independently."""
    *splits, byte_level = _get_pre_tokenizers(config)
    split = {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN.pattern},
        "behavior": "Removed",
        "invert": True,
    }
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and splits == [split]
        and not (byte_level["add_prefix_space"] or byte_level.get("use_regex", True))
        and not any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
        or _get_pre_tokenizers(config)[-1].get("type") != "ByteLevel"
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
