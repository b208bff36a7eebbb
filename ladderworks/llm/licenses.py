"""Detect licence texts and notices by the Dice coefficient of word bigrams, using only built-in Spark expressions.

Sets of sizes ``p`` and ``t`` can reach a coefficient of ``d`` only if ``p`` lies between ``t * d / (2 - d)`` and
``t * (2 - d) / d`` (size filter), and their intersection is at least that lower bound (overlap filter). The overlap
filter prunes most templates per document, and most sliding windows for the remaining templates. The size filter prunes
most templates per passage. Neither causes false negatives, and the scan needs no shuffle.
"""

import json
import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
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
    xxhash64,
)

from ladderworks.llm.frames import once, restore_columns, stash_columns, text_or_empty
from ladderworks.llm.license_templates import RIGHTS_RESERVED, TEMPLATES

AMBIGUOUS = "ambiguous"

_SPELLING_REPLACEMENTS = {
    "licence": "license",
    "noderivs": "noderivatives",
    "https:": "http:",
    " & ": " and ",
}
_WORD = r"[\p{L}\p{N}]+"
_REQUIRED_PHRASE_PATTERN = re.compile("«(.*?)»", re.DOTALL)
# Matches a negation such as "not licensed under", plus the first two words of the licence name.
_NEGATION_PATTERN = (
    r"(\bnot|\bnever|\bno\W+longer|cannot|n['’]t)\W+(be(en)?\W+)?"
    r"(licensed|released|distributed|available)\W+under(\W+\w+){2}"
)
# Word separators that mark a sentence, line and paragraph boundary, respectively.
_PASSAGE_BREAKS = [r"[.!?]\s", r"\n", r"\n[^\n]*\n"]
_TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<bigint>, telling: array<bigint>, length: int, least: int, most: int>>"
_FREE, _TAKEN = "0", "1"
# Overlaps are resolved in batches of this many matches, with one batch of context on each side.
_MATCHES_PER_BATCH = 1024


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add ``licenses``: an array of ``license``, ``dice`` and normalised ``passage`` structs, best match first.

    ``templates`` are (licence, text) pairs, where « and » enclose phrases that a match must contain. Each
    sentence, line and paragraph, and the whole text, is matched to its most similar template if the score reaches
    ``min_dice``. A tie between licences is reported as ``ambiguous``. Case, punctuation, whitespace, comment markers
    and a few spelling variants are ignored, and repeated passages are deduplicated.

    Each template is also compared with a sliding window of the same word count, which finds matches across paragraphs
    and inside sentences. A window is dropped if higher-scoring matches (on a tie, longer ones) cover at least half of
    it, since it is then the same notice at another offset or matched to a similar licence.

    Simple negations such as "not licensed under" do not match. Other qualifications, such as added clauses or a suffix
    on a known identifier, are not detected.

    Null texts and texts with fewer than two words have no matches. Long texts are scanned in full, in time linear in
    the number of words and notices. Rows are scanned independently, so duplicate rows, null ids and empty input need
    no special handling. Other columns are preserved; an existing ``licenses`` column is overwritten.
    """
    if not 0 < min_dice <= 1 or not templates:
        raise ValueError(
            "min_dice must be above 0 and at most 1, and there must be a template"
        )
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)
    vocab_sql = ", ".join(
        f"{bigram}L"
        for bigram in sorted(
            {bigram for template in prepared for bigram in template["bigrams"]}
        )
    )
    shared_bigrams = F.expr(
        f"array_distinct(filter(bigrams, bigram -> bigram IN ({vocab_sql})))"
    )

    def is_candidate(template: Column) -> Column:
        overlap = size(array_intersect(template["bigrams"], "shared"))
        min_overlap = template["least"]
        return (
            (size("shared") >= min_overlap)
            & _has_required_bigrams(col("shared"), template)
            & (overlap >= min_overlap)
        )

    candidates = F.filter(
        from_json(lit(json.dumps(prepared)), _TEMPLATES_SCHEMA), is_candidate
    )
    masked_text = when(
        size("candidates") > 0,
        regexp_replace(_normalize_text(col("text")), _NEGATION_PATTERN, " not so "),
    )
    vocab_positions = F.expr(
        f"array_compact(transform(bigrams, (bigram, i) -> if(bigram IN ({vocab_sql}), i, NULL)))"
    )
    steps = [
        ("shared", shared_bigrams),
        ("candidates", candidates),
        # The remaining intermediate columns are null for the many texts with no candidate template.
        ("text", masked_text),
        ("words", _tokenize(col("text"))),
        ("bigrams", _bigrams(col("words"))),
        ("known_at", vocab_positions),
        (
            "spans",
            _best_match_per_span(
                concat(_passage_spans(min_dice), _window_spans(min_dice))
            ),
        ),
        (
            "licenses",
            coalesce(_format_matches(_resolve_overlaps(col("spans"))), array()),
        ),
    ]
    df = stash_columns(
        docs,
        "text",
        _bind_once(_tokenize(_normalize_text(text_or_empty())), _bigrams).alias(
            "bigrams"
        ),
    )
    for name, expr in steps:
        df = df.withColumn(name, once(expr))
    return restore_columns(df, "licenses")


def primary_license(licenses: Column) -> Column:
    """Return the ``license`` and ``dice`` of the best match: null if there is none, ``ambiguous`` if licences tie.

    "All rights reserved" often appears in the copyright line above a licence, so it is used only as a fallback.
    """

    def get_top_match(matches: Column) -> Column:
        best = get(matches, 0)
        is_tied = exists(
            matches,
            lambda match: (match["dice"] == best["dice"])
            & (match["license"] != best["license"]),
        )
        return best.withField(
            "license", when(is_tied, AMBIGUOUS).otherwise(best["license"])
        ).dropFields("passage")

    return coalesce(
        _bind_once(
            F.filter(licenses, lambda match: match["license"] != RIGHTS_RESERVED),
            get_top_match,
        ),
        get_top_match(licenses),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_dice: float
) -> list[dict]:
    """Compute each template's bigrams, length and size bounds, using the same bigram expression as for documents."""
    phrases = sorted(
        {
            phrase
            for _, text in templates
            for phrase in [text, *_REQUIRED_PHRASE_PATTERN.findall(text)]
        }
    )
    phrase_array = from_json(lit(json.dumps(phrases)), "array<string>")
    bigram_hashes = transform(
        phrase_array,
        lambda phrase: _bind_once(_tokenize(_normalize_text(phrase)), _bigrams),
    )
    bigrams_by_phrase = dict(
        zip(phrases, spark.sql("SELECT 1").select(bigram_hashes).first()[0])
    )
    if not all(bigrams_by_phrase.values()):
        raise ValueError(
            "A template, and each part of it between « and », needs at least two words"
        )
    ratio, epsilon = min_dice / (2 - min_dice), 1e-9
    return [
        {
            "license": name,
            "bigrams": (bigrams := sorted(set(bigrams_by_phrase[text]))),
            "telling": [
                bigram
                for phrase in _REQUIRED_PHRASE_PATTERN.findall(text)
                for bigram in bigrams_by_phrase[phrase]
            ],
            "length": len(bigrams_by_phrase[text]),
            "least": math.ceil(len(bigrams) * ratio - epsilon),
            "most": math.floor(len(bigrams) / ratio + epsilon),
        }
        for name, text in templates
    ]


def _passage_spans(min_dice: float) -> Column:
    """Match each passage of ``text`` against the ``candidates``, using the ``words`` and ``bigrams`` columns."""

    def score_passage(start: Column, end: Column) -> Column:
        def score_candidates(bigrams: Column) -> Column:
            eligible = F.filter(
                "candidates",
                lambda template: size(bigrams).between(
                    template["least"], template["most"]
                ),
            )
            return transform(
                eligible,
                lambda template: _score_span(
                    bigrams, template, start, end - start - 1, False
                ),
            )

        scored_spans = _bind_once(
            array_distinct(_slice_array(col("bigrams"), start, end - start - 1)),
            score_candidates,
        )
        return when(end - start > 1, scored_spans).otherwise(array())

    def score_passages(ends: Column) -> Column:
        return flatten(
            transform(
                ends,
                lambda end, i: score_passage(coalesce(get(ends, i - 1), lit(0)), end),
            )
        )

    def find_passage_ends(separators: Column) -> Column:
        def find_breaks(pattern: str) -> Column:
            return array_compact(
                transform(
                    separators,
                    lambda sep, i: when((sep != " ") & sep.rlike(pattern), i),
                )
            )

        text_end = array(size("words"))
        return array(
            text_end,
            *[concat(find_breaks(pattern), text_end) for pattern in _PASSAGE_BREAKS],
        )

    spans = flatten(
        transform(_bind_once(split("text", _WORD), find_passage_ends), score_passages)
    )
    return F.filter(spans, lambda span: -span["order"] >= min_dice)


def _window_spans(min_dice: float) -> Column:
    """Return the sliding windows of each candidate's length that score at least ``min_dice``.

    Only windows with ``least`` or more bigram hits can qualify. ``known_at`` holds the positions of the ``bigrams``
    that occur in any template.
    """
    bigrams = col("bigrams")

    def match_windows(template: Column) -> Column:
        length = template["length"]

        def find_window_starts(hits: Column) -> Column:
            def find_starts_for_hit(first_hit: Column, i: Column) -> Column:
                last_required_hit = get(hits, i + template["least"] - 1)
                min_start = greatest(
                    get(hits, i - 1) + 1, last_required_hit - length + 1, lit(0)
                )
                max_start = least(first_hit, size(bigrams) - length)
                return when(
                    last_required_hit.isNotNull() & (min_start <= max_start),
                    sequence(min_start, max_start),
                ).otherwise(array())

            return flatten(transform(hits, find_starts_for_hit))

        def score_window(start: Column) -> Column:
            window_bigrams = array_distinct(_slice_array(bigrams, start, length))
            return _bind_once(
                window_bigrams,
                lambda distinct: _score_span(distinct, template, start, length, True),
            )

        hit_positions = F.filter(
            "known_at",
            lambda position: array_contains(template["bigrams"], bigrams[position]),
        )
        return F.filter(
            transform(_bind_once(hit_positions, find_window_starts), score_window),
            lambda span: -span["order"] >= min_dice,
        )

    return flatten(transform("candidates", match_windows))


def _score_span(
    bigrams: Column, template: Column, start: Column, length: Column, is_window: bool
) -> Column:
    """Build a scored span. ``order`` is the negated Dice coefficient, or null if a required bigram is missing."""
    overlap = size(array_intersect(bigrams, template["bigrams"]))
    sort_key = when(
        _has_required_bigrams(bigrams, template),
        -2 * overlap / (size(bigrams) + size(template["bigrams"])),
    )
    fields = {
        "start": start,
        "length": length,
        "order": sort_key,
        "license": template["license"],
    }
    return struct(
        *[value.alias(field) for field, value in fields.items()],
        lit(is_window).alias("is_window"),
    )


def _has_required_bigrams(bigrams: Column, template: Column) -> Column:
    return forall(template["telling"], lambda bigram: array_contains(bigrams, bigram))


def _best_match_per_span(spans: Column) -> Column:
    """Keep the best match per (start, length), sorted by that key. Ties between licences are marked ``ambiguous``."""

    def mark_ties(sorted_spans: Column) -> Column:
        def mark_if_tied(span: Column, i: Column) -> Column:
            is_tied = _fields_equal(
                span, get(sorted_spans, i + 1), "start", "length", "order"
            )
            return span.withField(
                "license", when(is_tied, AMBIGUOUS).otherwise(span["license"])
            )

        return transform(sorted_spans, mark_if_tied)

    distinct_spans = _dedup_sorted(
        sort_array(spans), "start", "length", "order", "license"
    )
    return _dedup_sorted(_bind_once(distinct_spans, mark_ties), "start", "length")


def _resolve_overlaps(spans: Column) -> Column:
    """Filter sorted ``spans`` to all passages plus the windows selected by :func:`_greedy_selection_mask`."""

    def resolve_batch(batch_start: Column) -> Column:
        def build_sort_entry(i: Column) -> Column:
            neg_dice = spans[i]["order"].alias("order")
            neg_length = (-spans[i]["length"]).alias("brevity")
            return struct(
                neg_dice,
                neg_length,
                spans[i]["license"].alias("license"),
                i.alias("i"),
                spans[i].alias("span"),
            )

        def select_spans(ranked: Column, mask: Column) -> Column:
            def should_keep(entry: Column, rank: Column) -> Column:
                is_selected = ~entry["span"]["is_window"] | (
                    substring(mask, rank + 1, 1).cast("string") == _TAKEN
                )
                return (
                    entry["i"].between(
                        batch_start, batch_start + _MATCHES_PER_BATCH - 1
                    )
                    & is_selected
                )

            return F.filter(ranked, should_keep)["span"]

        low = greatest(batch_start - _MATCHES_PER_BATCH, lit(0))
        high = least(batch_start + 2 * _MATCHES_PER_BATCH, size(spans))
        return _bind_once(
            sort_array(transform(sequence(low, high - 1), build_sort_entry)),
            lambda ranked: _bind_once(
                _greedy_selection_mask(ranked["span"], spans[low]["start"]),
                lambda mask: select_spans(ranked, mask),
            ),
        )

    batch_starts = when(
        size(spans) > 0, sequence(lit(0), size(spans) - 1, lit(_MATCHES_PER_BATCH))
    )
    return flatten(transform(batch_starts, resolve_batch))


def _greedy_selection_mask(spans: Column, base_offset: Column) -> Column:
    """Select spans in order if more than half of their positions are still uncovered. Return one flag byte per span."""

    def repeat_flag(flag: str, count: Column | int = 1) -> Column:
        return repeat(lit(flag), count).cast("binary")

    def try_select(acc: Column, span: Column) -> Column:
        start = span["start"] - base_offset + 1
        length = span["length"]
        n_uncovered = F.length(
            replace(substring(acc["marks"], start, length).cast("string"), lit(_TAKEN))
        )
        coverage = overlay(acc["marks"], repeat_flag(_TAKEN, length), start, length)
        selected_state = struct(
            coverage.alias("marks"),
            concat(acc["outcomes"], repeat_flag(_TAKEN)).alias("outcomes"),
        )
        rejected_state = acc.withField(
            "outcomes", concat(acc["outcomes"], repeat_flag(_FREE))
        )
        return when(2 * n_uncovered > length, selected_state).otherwise(rejected_state)

    n_positions = (
        array_max(transform(spans, lambda span: span["start"] + span["length"]))
        - base_offset
    )
    initial_state = struct(
        repeat_flag(_FREE, n_positions).alias("marks"),
        repeat_flag(_FREE, 0).alias("outcomes"),
    )
    return aggregate(spans, initial_state, try_select)["outcomes"]


def _format_matches(spans: Column) -> Column:
    def with_passage(span: Column) -> Column:
        passage = array_join(
            _slice_array(col("words"), span["start"], span["length"] + 1), " "
        )
        return struct(
            span["order"].alias("order"),
            span["license"].alias("license"),
            passage.alias("passage"),
        )

    def with_dice(match: Column) -> Column:
        dice = (-match["order"]).alias("dice")
        return struct(
            match["license"].alias("license"), dice, match["passage"].alias("passage")
        )

    return transform(
        _dedup_sorted(
            sort_array(transform(spans, with_passage)), "order", "license", "passage"
        ),
        with_dice,
    )


def _dedup_sorted(sorted_structs: Column, *fields: str) -> Column:
    """Deduplicate a sorted array on ``fields``, keeping the first. ``array_distinct`` is quadratic on structs."""
    return _bind_once(
        sorted_structs,
        lambda items: F.filter(
            items, lambda item, i: ~_fields_equal(item, get(items, i - 1), *fields)
        ),
    )


def _fields_equal(left: Column, right: Column, *fields: str) -> Column:
    first, *rest = fields
    is_equal = left[first].eqNullSafe(right[first])
    return is_equal & _fields_equal(left, right, *rest) if rest else is_equal


def _slice_array(values: Column, start: Column, length: Column) -> Column:
    """Return ``length`` values from index ``start``. Inside a lambda, ``slice`` would copy the whole array first."""
    return transform(
        sequence(start, start + length - 1), lambda position: values[position]
    )


def _normalize_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _bigrams(words: Column) -> Column:
    """Hash each pair of adjacent words."""
    return transform(
        F.slice(words, 2, size(words)), lambda word, i: xxhash64(words[i], word)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]
