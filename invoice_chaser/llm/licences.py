"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions.

Each sentence, line and paragraph of a text, as well as the full text, is a *passage* that is compared
with the templates. Notices embedded in other text are found with a sliding *window* of the same word
count as the template. Three lossless filters prune candidates: a template must be similar in size to
the passage, a text or passage must contain a *cue word* (every match requires at least one), and a
window must contain enough of its template's bigrams. Long licence templates are only compared with
the full text.

Related licences share most of their wording, and long ones quote others, so overlapping hits are
resolved by highest *evidence*: the number of matched template bigrams minus the number of unmatched ones.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from invoice_chaser.llm.frames import bind_once, select_id_and_text
from invoice_chaser.llm.licence_templates import TEMPLATES, Template

_WORD_PATTERN = r"[\p{L}\p{N}]+"

# Sentence, line and paragraph delimiters. A line containing only comment markers is treated as blank.
_PASSAGE_DELIMITERS = (r"[.!?]\s+", r"[\r\n]+", r"\n[^\p{L}\p{N}\n]*\n")

# Normalize the British spelling to the American one.
_SPELLING_REPLACEMENT = ("licenc", "licens")

_SCORE_TOLERANCE = 1e-9

MAX_WINDOW_WORDS = 300

# Scores are negated so that hits sort best first. `start` and `end` are 0-based word offsets, with `end` exclusive.
_HITS_SCHEMA = "array<struct<minus_evidence: int, minus_dice: double, licence: string, start: int, end: int>>"


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, its best `licence` and `dice` score, and all `matches`, best first.

    Matching ignores case, punctuation and whitespace. A passage or window matches a template's
    licence if its Dice coefficient meets the threshold and it overlaps no higher-ranked accepted hit.
    Hits are ranked by evidence, then by Dice coefficient, with ties broken by ascending licence name.
    `matches` has one entry per licence, with the `dice` of its best hit.

    Unmatched texts, including null and empty ones, get a null licence and a `dice` of 0.
    Texts are never truncated. Rows are scanned independently, so null and duplicate ids are allowed.
    Other columns are ignored, and an empty input produces an empty result.
    """
    tokenized = [
        (template.licence, _tokenize_template(template.text)) for template in templates
    ]
    if not (
        0 < threshold <= 1
        and tokenized
        and all(len(words) > 1 for _, words in tokenized)
    ):
        raise ValueError(
            "a threshold between 0 and 1, and templates of two words or more, are needed"
        )
    short_cues, short_templates = _compile_templates(
        [entry for entry in tokenized if len(entry[1]) <= MAX_WINDOW_WORDS], threshold
    )
    long_cues, long_templates = _compile_templates(
        [entry for entry in tokenized if len(entry[1]) > MAX_WINDOW_WORDS], threshold
    )

    text = col("text")
    splits = array_distinct(
        array(
            array(text), *(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
        )
    )
    passage_hits = transform(
        splits,
        lambda passages: _find_passage_hits(
            transform(passages, _tokenize), short_cues, short_templates, threshold
        ),
    )

    def find_matches(words: Column) -> Column:
        short_hits = concat(
            flatten(passage_hits), _find_window_hits(words, short_templates, threshold)
        )
        hits = concat(
            _find_passage_hits(array(words), long_cues, long_templates, threshold),
            when(arrays_overlap(words, short_cues), short_hits).otherwise(array()),
        )
        return bind_once(_drop_overlapping_hits(hits), _select_best_per_licence)

    matches = bind_once(_tokenize(coalesce(text, lit(""))), find_matches)
    best_match = get("matches", 0)
    summary_cols = [
        best_match["licence"].alias("licence"),
        coalesce(best_match["dice"], lit(0.0)).alias("dice"),
    ]
    return (
        select_id_and_text(docs)
        .select("doc_id", matches.alias("matches"))
        .select("doc_id", *summary_cols, "matches")
    )


def _compile_templates(
    tokenized: Sequence[tuple[str, list[str]]], threshold: float
) -> tuple[Column, Column]:
    """Return the cue words and the compiled templates as two array literals."""
    cues, templates = set(), []
    for licence, words in tokenized:
        bigrams = set(pairwise(words))
        cues |= _select_cue_words(bigrams, threshold)
        sizes = {
            "n_words": len(words),
            "least_overlap": _compute_min_overlap(bigrams, threshold),
        }
        templates.append(
            {"licence": licence, "bigrams": sorted(map(" ".join, bigrams)), **sizes}
        )
    schema = "array<struct<licence: string, bigrams: array<string>, n_words: int, least_overlap: int>>"
    return _array_literal(sorted(cues), "array<string>"), _array_literal(
        templates, schema
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        replace(lower(text), *map(lit, _SPELLING_REPLACEMENT)), lit(_WORD_PATTERN), 0
    )


def _tokenize_template(text: str) -> list[str]:
    return regex.findall(_WORD_PATTERN, text.lower().replace(*_SPELLING_REPLACEMENT))


def _array_literal(values: list, schema: str) -> Column:
    """Build an array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(values)), schema)


def _build_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return transform(next_words, lambda word, i: concat(get(words, i), lit(" "), word))


def _compute_min_overlap(bigrams: set[tuple[str, str]], threshold: float) -> int:
    """Return the minimum number of template bigrams a candidate must contain to meet the threshold."""
    return max(
        1, math.ceil(len(bigrams) * threshold / (2 - threshold) - _SCORE_TOLERANCE)
    )


def _select_cue_words(bigrams: set[tuple[str, str]], threshold: float) -> set[str]:
    """Select a template's longest words until the bigrams containing none of them are too few to meet the threshold."""
    bigrams_by_word = defaultdict(set)
    cues = set()
    uncovered = set(bigrams)
    for bigram in bigrams:
        for word in bigram:
            bigrams_by_word[word].add(bigram)
    words_by_length = sorted(bigrams_by_word, key=lambda word: (len(word), word))
    while len(uncovered) >= _compute_min_overlap(bigrams, threshold):
        cues.add(cue := words_by_length.pop())
        uncovered -= bigrams_by_word[cue]
    return cues


def _meets_threshold(
    overlap: Column, n_bigrams: Column, template: Column, threshold: float
) -> Column:
    """Check whether a set of `n_bigrams` bigrams, sharing `overlap` with the template, meets the Dice threshold."""
    return (
        2 * overlap / (n_bigrams + size(template["bigrams"]))
        >= threshold - _SCORE_TOLERANCE
    )


def _score_match(
    bigrams: Column, template: Column, start: Column, end: Column
) -> Column:
    template_size = size(template["bigrams"])

    def build_hit(overlap: Column) -> Column:
        fields = {
            "minus_evidence": template_size - 2 * overlap,
            "minus_dice": -2 * overlap / (size(bigrams) + template_size),
        }
        fields |= {"licence": template["licence"], "start": start, "end": end}
        return struct(*(value.alias(name) for name, value in fields.items()))

    return bind_once(size(array_intersect(bigrams, template["bigrams"])), build_hit)


def _filter_hits(hits: Column, threshold: float) -> Column:
    return F.filter(
        hits, lambda hit: -hit["minus_dice"] >= threshold - _SCORE_TOLERANCE
    )


def _find_passage_hits(
    passages: Column, cues: Column, templates: Column, threshold: float
) -> Column:
    """Return the best hit among similarly sized templates for each consecutive, tokenized passage of a text."""

    def scan_passage(acc: Column, words: Column) -> Column:
        start = acc["end"]
        end = acc["end"] + size(words)

        def find_best_hit(bigrams: Column) -> Column:
            def passes_size_filter(template: Column) -> Column:
                return _meets_threshold(
                    least(size(bigrams), size(template["bigrams"])),
                    size(bigrams),
                    template,
                    threshold,
                )

            scored = transform(
                F.filter(templates, passes_size_filter),
                lambda template: _score_match(bigrams, template, start, end),
            )
            return F.slice(sort_array(_filter_hits(scored, threshold)), 1, 1)

        best_hit = bind_once(array_distinct(_build_bigrams(words)), find_best_hit)
        hits = when(arrays_overlap(words, cues), concat(acc["hits"], best_hit))
        return struct(end.alias("end"), hits.otherwise(acc["hits"]).alias("hits"))

    initial_state = struct(
        lit(0).alias("end"), array().cast(_HITS_SCHEMA).alias("hits")
    )
    return aggregate(passages, initial_state, scan_passage)["hits"]


def _find_window_hits(words: Column, templates: Column, threshold: float) -> Column:
    """Return sliding-window hits for each template, scoring only template-length windows with enough bigram overlap."""

    def match_template(bigrams: Column, template: Column) -> Column:
        window_size = template["n_words"]
        min_overlap = template["least_overlap"]

        def find_window_starts(positions: Column) -> Column:
            def build_start_range(position: Column, i: Column) -> Column:
                min_start = greatest(
                    get(positions, i + min_overlap - 1) - window_size + 2,
                    get(positions, i - 1) + 1,
                    lit(0),
                )
                max_start = least(position, size(words) - window_size)
                is_valid_range = (i + min_overlap <= size(positions)) & (
                    min_start <= max_start
                )
                return when(is_valid_range, sequence(min_start, max_start)).otherwise(
                    array()
                )

            return flatten(transform(positions, build_start_range))

        def score_window(start: Column) -> Column:
            window = array_distinct(F.slice(bigrams, start + 1, window_size - 1))
            return bind_once(
                window,
                lambda window_bigrams: _score_match(
                    window_bigrams, template, start, start + window_size
                ),
            )

        match_positions = transform(
            bigrams,
            lambda bigram, i: when(array_contains(template["bigrams"], bigram), i),
        )
        return _filter_hits(
            transform(
                bind_once(
                    F.filter(match_positions, lambda i: i.isNotNull()),
                    find_window_starts,
                ),
                score_window,
            ),
            threshold,
        )

    def select_candidates(matched_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            shared_bigrams = array_intersect(template["bigrams"], matched_bigrams)
            min_overlap = template["least_overlap"]
            return (
                (template["n_words"] <= size(words))
                & (size(matched_bigrams) >= min_overlap)
                & (size(shared_bigrams) >= min_overlap)
            )

        return F.filter(templates, is_candidate)

    def match_all_templates(bigrams: Column) -> Column:
        candidates = bind_once(
            array_intersect(bigrams, flatten(templates["bigrams"])), select_candidates
        )
        return flatten(
            transform(candidates, lambda template: match_template(bigrams, template))
        )

    return bind_once(_build_bigrams(words), match_all_templates)


def _drop_overlapping_hits(hits: Column) -> Column:
    """Greedily select hits from best to worst, skipping any that overlap an already selected hit."""

    def append_if_disjoint(selected: Column, hit: Column) -> Column:
        has_overlap = exists(
            selected,
            lambda other: (other["start"] < hit["end"]) & (hit["start"] < other["end"]),
        )
        return when(has_overlap, selected).otherwise(concat(selected, array(hit)))

    return aggregate(sort_array(hits), array().cast(_HITS_SCHEMA), append_if_disjoint)


def _select_best_per_licence(ranked: Column) -> Column:
    def get_best_match(licence: Column) -> Column:
        match = element_at(
            ranked, array_position(ranked["licence"], licence).cast("int")
        )
        return struct(licence.alias("licence"), (-match["minus_dice"]).alias("dice"))

    return transform(array_distinct(ranked["licence"]), get_best_match)
