"""Detect credentials in text using known patterns and entropy. Uses only built-in functions and needs no shuffle.

Matches of known patterns are always reported. In addition, every long run of key-like characters is a candidate.
Each candidate is assigned the narrowest matching character class. It is flagged if the Shannon entropy of any
sliding window reaches the threshold for that class and no allow-list pattern matches it.

A run that is not flagged as a whole may still contain a secret after a prefix or inside a path. Each of its
slash-separated segments is then searched for maximal runs of the narrower alphabets. The segment is flagged if any
of those runs reaches the threshold for its own class and no allow-list pattern matches the segment.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    greatest,
    instr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pairwell.llm.columns import find_matches, let, replace_spans, sanitize_text


class SecretPattern(NamedTuple):
    """A known secret format. A match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """Candidates matching ``pattern`` are flagged if any window reaches ``min_entropy`` bits per character."""

    name: str
    pattern: str
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]+", 0, 16),
    SecretPattern("hex", "[0-9a-f]{32,}", 0, 32),
)
ENTROPY_KIND = "entropy"
SECRET_KINDS = (
    *(secret_pattern.kind for secret_pattern in SECRET_PATTERNS),
    ENTROPY_KIND,
)

ENTROPY_WINDOW_SIZE = 20
ALPHABET = string.ascii_letters + string.digits + "+/_-"
NARROW_ALPHABETS = ("0-9a-fA-F", "a-z0-9", "A-Z0-9", "a-z0-9+_-", "A-Z0-9+_-")
UUID = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"

# Narrowest class first. To exclude ordinary words, each requires mixed digits and letters or frequent case changes.
# Window entropy is at most log2(20) = 4.3 bits; random keys average 3.4 (hex), 3.8 (single case) and 4.0 (base64).
CHARACTER_CLASSES = (
    CharacterClass("hex", r"^(?=.*\d)(?=.*\D)[0-9a-fA-F]+$", 3.0),
    CharacterClass("one_case", r"^(?=(?:\D*+\d++){2})(?:[A-Z0-9]+|[a-z0-9]+)$", 3.5),
    CharacterClass(
        "base64",
        r"^(?=(?:\D*+\d++){2}|(?>.*?[a-z][A-Z]{2}){2})(?=.*[a-z])(?=.*[A-Z])",
        3.8,
    ),
    # Single case with separators. Excludes UUIDs, and slugs and file names, where numbers stand alone or end a word.
    CharacterClass(
        "grouped",
        rf"^(?=(?>.*?\d[A-Za-z]){{2}})(?!.*{UUID})(?:[^a-z]++|[^A-Z]++)$",
        3.5,
    ),
)

# Common false positives: UUIDs, integrity digests, placeholders, alphabets and file paths.
ALLOW_LIST = (
    f"^{UUID}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy|redacted|x{6}",
    r"(?i)abcdefgh|01234567|12345678",
    r"/[a-z]{3,}/[a-z]{3,}/",
)


def scan_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)`` spans, sorted by start and then in SECRET_KINDS order.

    A span covers the whole match, so an assignment span includes its keyword. Spans of different kinds may overlap.
    Null or empty text has no spans. All rows are kept, including duplicates. An existing ``secrets`` column is replaced.
    """
    return docs.withColumn("secrets", secret_spans(sanitize_text(text_col), allow_list))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[secret]",
    allow_list: Sequence[str] = ALLOW_LIST,
    text_col: str = "text",
) -> DataFrame:
    """Replace every secret with ``replacement``. Null texts and texts without secrets are unchanged."""
    spans = secret_spans(sanitize_text(text_col), allow_list)
    return docs.withColumn(
        text_col,
        let(
            spans,
            lambda matches: replace_spans(
                make_valid_utf8(text_col), matches, replacement
            ),
        ),
    )


def secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return the secret spans in a non-null text, in the format described in ``scan_secrets``."""

    def with_kind_index(spans: Column, kind_index: int) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span.start.alias("start"),
                lit(kind_index).alias("kind"),
                span.end.alias("end"),
            ),
        )

    def with_kind_name(span: Column) -> Column:
        return struct(
            lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    def find_sorted_spans(bound_text: Column) -> Column:
        spans_by_kind = [
            *(_pattern_spans(bound_text, pattern) for pattern in SECRET_PATTERNS),
            _entropy_spans(bound_text, allow_list),
        ]
        return sort_array(
            concat(
                *(with_kind_index(spans, i) for i, spans in enumerate(spans_by_kind))
            )
        )

    return transform(let(text, find_sorted_spans), with_kind_name)


def max_window_entropy(
    candidate: Column,
    window_size: int = ENTROPY_WINDOW_SIZE,
    enough: Column | float = math.inf,
) -> Column:
    """Return the maximum sliding-window entropy, in bits per character, of a string over ALPHABET.

    The result is null if the string is shorter than the window. A window's entropy is
    ``log2(window_size) - weight / window_size``, where ``weight`` is the sum of ``n * log2(n)`` over its character
    counts. Each step updates the weight incrementally from the counts of the outgoing and incoming characters.
    The scan short-circuits at the first entropy that reaches ``enough``, which keeps long encoded blobs cheap.
    """
    # weight_deltas[n] is the increase in weight when a count goes from n to n + 1.
    weight_deltas = lit(
        [
            (n + 1) * math.log2(n + 1) - n * math.log2(max(n, 1))
            for n in range(window_size)
        ]
    )
    # Every step copies the counts, so they are packed as bit fields into a few longs.
    n_bits = window_size.bit_length()
    slots, field_indices = zip(
        *(divmod(code, 63 // n_bits) for code in range(len(ALPHABET)))
    )
    slot_by_code = lit(list(slots))
    shift_by_code = lit([n_bits * field_index for field_index in field_indices])

    def get_count(counts: Column, code: Column) -> Column:
        return call_function(
            "shiftright", counts[slot_by_code[code]], shift_by_code[code]
        ) % (1 << n_bits)

    def get_increment(slot: Column, code: Column) -> Column:
        increment = call_function("shiftleft", lit(1).cast("long"), shift_by_code[code])
        return when(slot == slot_by_code[code], increment).otherwise(0)

    def make_state(counts: Column, weight: Column, peak: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), peak.alias("peak")
        )

    def compute_peak_entropy(codes: Column, threshold: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = codes[i]
            outgoing = get(codes, i - window_size)
            loss = when(
                i >= window_size, weight_deltas[get_count(acc.counts, outgoing) - 1]
            ).otherwise(0.0)
            gain = weight_deltas[
                get_count(acc.counts, incoming)
                - incoming.eqNullSafe(outgoing).cast("int")
            ]
            weight = acc.weight - loss + gain
            counts = transform(
                acc.counts,
                lambda n, slot: n
                - get_increment(slot, outgoing)
                + get_increment(slot, incoming),
            )
            peak = when(
                i >= window_size - 1,
                greatest(acc.peak, math.log2(window_size) - weight / window_size),
            )
            return when(acc.peak >= threshold, acc).otherwise(
                make_state(counts, weight, peak)
            )

        initial_state = make_state(
            array_repeat(lit(0).cast("long"), slots[-1] + 1),
            lit(0.0),
            lit(None).cast("double"),
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, slide_window
        ).peak

    char_codes = transform(
        split(candidate, ""), lambda character: instr(lit(ALPHABET), character) - 1
    )
    return let(
        lit(enough),
        lambda threshold: let(
            char_codes, lambda codes: compute_peak_entropy(codes, threshold)
        ),
    )


def _pattern_spans(text: Column, secret_pattern: SecretPattern) -> Column:
    return F.filter(
        find_matches(text, secret_pattern.pattern),
        lambda match: length(
            regexp_extract(match.value, secret_pattern.pattern, secret_pattern.group)
        )
        >= secret_pattern.min_length,
    )


def _entropy_spans(text: Column, allow_list: Sequence[str]) -> Column:
    def is_allowed(value: Column) -> Column:
        return (
            value.rlike("|".join(f"(?:{entry})" for entry in allow_list))
            if allow_list
            else lit(False)
        )

    def has_high_entropy(candidate: Column) -> Column:
        threshold = coalesce(
            *(
                when(candidate.rlike(c.pattern), c.min_entropy)
                for c in CHARACTER_CLASSES
            )
        )
        return let(
            threshold,
            lambda bits: when(
                bits.isNotNull(), max_window_entropy(candidate, enough=bits) >= bits
            ),
        )

    def find_secrets_in_run(run: Column) -> Column:
        def contains_secret(segment: Column) -> Column:
            matches = (
                regexp_extract_all(segment.value, lit(_char_run_pattern(charset)), 0)
                for charset in NARROW_ALPHABETS
            )
            candidates = array_remove(array_distinct(concat(*matches)), run.value)
            return when(
                ~is_allowed(segment.value), exists(candidates, has_high_entropy)
            )

        def to_absolute_span(segment: Column) -> Column:
            return segment.withField("start", run.start + segment.start).withField(
                "end", run.start + segment.end
            )

        segments = transform(
            F.filter(find_matches(run.value, _char_run_pattern("^/")), contains_secret),
            to_absolute_span,
        )
        return when(
            ~is_allowed(run.value) & has_high_entropy(run.value), array(run)
        ).otherwise(segments)

    return flatten(
        transform(
            find_matches(text, _char_run_pattern("A-Za-z0-9+/_-")), find_secrets_in_run
        )
    )


def _char_run_pattern(charset: str) -> str:
    return f"[{charset}]{{{ENTROPY_WINDOW_SIZE},}}"
