"""Detect and redact credentials using only built-in Spark functions.

A trigram index selects the candidate rules for each document, and only their regexes are evaluated.
Rules without a mandatory trigram run on every document. Text is never shuffled: the candidates are
broadcast or, if there are too many to broadcast, the trigram queries are evaluated inline on each row.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from invoice_chaser.llm.frames import (
    bind_once,
    wrap_rows,
    materialize_until_release,
    select_id_and_text,
    unwrap_rows,
)
from invoice_chaser.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    candidates,
    find_query_trigrams,
    build_trigram_index,
    match_queries,
    trigram_query,
)

MAX_BROADCAST_CANDIDATES = 1_000_000
PLACEHOLDER = "[REDACTED]"

_CHUNK_CHARS = 1024

# ASCII control character SUB, used to mask each byte of a secret while spans are removed from the text.
_SUBSTITUTE = "\x1a"


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret: leftmost non-overlapping matches whose `group` has at least `min_chars` characters.

    The capture group is the secret itself. It must end where the match ends, and a match must not be empty.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule(
        "jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, each with `start`, exclusive `end`, `kind` and `secret_start`.

    A span covers the full match, such as a name and its assigned value; the secret begins at `secret_start`.
    Offsets are zero-based, in code points. Spans of different kinds can overlap and are sorted by start,
    then by rule order. Null or empty text has no spans, and long texts are never truncated.
    Rows are verified independently, so null and duplicate ids are safe.
    """
    return _with_spans(select_id_and_text(docs), rules).select("row.doc_id", "spans")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each contiguous run of secrets found by `find_secrets` with one placeholder, preserving all columns.

    The name before an assigned value is preserved. Texts without secrets, including nulls, are unchanged.
    """
    text = col("row.text").cast("string")
    redacted = array_join(_pieces(text, col("spans"))["clear"], placeholder)
    return unwrap_rows(
        _with_spans(docs, rules), when(size("spans") > 0, redacted).otherwise(text)
    )


def mask_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Replace each byte of a secret with SUB, and any pre-existing SUB with a space.

    Apply this before removing spans from the text, since that can delete the name that identifies a
    value as a secret. Byte offsets are preserved.
    """

    def mask_piece(piece: Column) -> Column:
        return concat(
            piece["clear"], repeat(lit(_SUBSTITUTE), octet_length(piece["secret"]))
        )

    def mask_spans(spans: Column) -> Column:
        sanitized = replace(text, lit(_SUBSTITUTE), lit(" "))
        return when(
            size(spans) > 0,
            array_join(transform(_pieces(sanitized, spans), mask_piece), ""),
        ).otherwise(sanitized)

    return bind_once(
        bind_once(
            _match_queries_inline(text, rules),
            lambda matched: _find_verified_spans(text, matched, rules),
        ),
        mask_spans,
    )


def redact_masks(text: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each remaining run of mask characters from `mask_secrets` with one placeholder."""
    return array_join(split(text, f"{_SUBSTITUTE}+"), placeholder)


def _build_trigram_queries(rules: Sequence[Rule]) -> dict[str, TrigramQuery]:
    """Build a query for each rule that has a mandatory trigram, keyed by rule index."""
    queries = {
        str(number): trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    return {name: query for name, query in queries.items() if query != MATCH_ALL}


def _match_queries_inline(text: Column, rules: Sequence[Rule]) -> Column:
    queries = _build_trigram_queries(rules)
    text_trigrams = bind_once(
        lower(text),
        lambda lower_text: find_query_trigrams(lower_text, queries.values()),
    )
    return bind_once(text_trigrams, lambda trigrams: match_queries(trigrams, queries))


def _with_spans(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Wrap documents with `wrap_rows` and add their secret `spans`."""
    rows = wrap_rows(docs)
    text = col("row.text").cast("string")
    if queries := _build_trigram_queries(rules):
        index = build_trigram_index(
            rows.select("key_hash", text.alias("text")), "key_hash", queries.values()
        )
        candidates_df = materialize_until_release(
            candidates(index, "key_hash", queries)
        )
        if candidates_df.count() <= MAX_BROADCAST_CANDIDATES:
            rows = rows.join(broadcast(candidates_df), "key_hash", "left")
        else:
            rows = rows.withColumn("queries", _match_queries_inline(text, rules))
    return rows.select(
        "row", _find_verified_spans(text, col("queries"), rules).alias("spans")
    )


def _find_verified_spans(
    text: Column, matched_queries: Column, rules: Sequence[Rule]
) -> Column:
    """Find spans for the rules listed in `matched_queries` and for rules that have no trigram query."""
    queries = _build_trigram_queries(rules)

    def get_candidate_text(number: int) -> Column:
        return (
            when(array_contains(matched_queries, str(number)), text)
            if str(number) in queries
            else text
        )

    sorted_spans = sort_array(
        concat(
            *(
                _matches(get_candidate_text(number), rule, number)
                for number, rule in enumerate(rules)
            )
        )
    )
    return transform(sorted_spans, lambda span: span.dropFields("rule"))


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """Return the spans that match a rule, deriving offsets from the lengths of the matches and the gaps between them."""
    pattern = lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - length(match),
            "rule": lit(number),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_secret_start(span: Column, secret: Column) -> Column:
        return span.withField("secret_start", span["end"] - length(secret))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, _prefix_scan(offset_deltas, operator.add), build_span)
        spans = zip_with(
            spans, regexp_extract_all(text, pattern, rule.group), add_secret_start
        )
        valid_spans = F.filter(
            spans, lambda span: span["end"] - span["secret_start"] >= rule.min_chars
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return bind_once(regexp_extract_all(text, pattern, 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array. Uses doubling, as repeated appends take quadratic time."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan_all_levels(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial)))), initial, scan_step
        )

    return bind_once(values.cast("array<int>"), scan_all_levels)


def _pieces(text: Column, spans: Column) -> Column:
    """Split a text with at least one span into pairs of `clear` text and the `secret` after it (empty for the last).

    Pieces are read from fixed-size chunks, since `substring` would otherwise rescan the text from the start for each.
    """

    def find_gaps(secret_spans: Column) -> Column:
        starts = concat(array(lit(0)), _prefix_scan(secret_spans["end"], greatest))
        ends = concat(secret_spans["start"], array(length(text)))
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            gaps,
            lambda gap, i: (gap["start"] < gap["end"])
            | (i == 0)
            | (i == size(secret_spans)),
        )

    def extract_pieces(chunks: Column, gaps: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, n_chunks = (
                (chars / _CHUNK_CHARS).cast("int") for chars in (start, end - start)
            )
            enclosing_text = array_join(
                F.slice(chunks, first_chunk + 1, n_chunks + 2), ""
            )
            return substring(enclosing_text, start % _CHUNK_CHARS + 1, end - start)

        def build_piece(gap: Column, i: Column) -> Column:
            secret = slice_text(
                gap["end"], coalesce(get(gaps, i + 1)["start"], gap["end"])
            )
            return struct(
                slice_text(gap["start"], gap["end"]).alias("clear"),
                secret.alias("secret"),
            )

        return transform(gaps, build_piece)

    secret_spans = sort_array(
        transform(spans, lambda span: span.withField("start", span["secret_start"]))
    )
    text_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    return bind_once(
        text_chunks,
        lambda chunks: bind_once(
            bind_once(secret_spans, find_gaps),
            lambda gaps: extract_pieces(chunks, gaps),
        ),
    )
