"""Finding mentions of personal data in text, and the entities that they refer to. Built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from pairwell.llm.columns import let
from pairwell.llm.person_names import SCRIPTS, TITLES

NAME_KIND = "name"
ALL_TITLES = [title for titles in TITLES.values() for title in titles]
GIVEN_NAMES = {
    gender: [
        name
        for script in SCRIPTS.values()
        for name in script.given_names[gender].split()
    ]
    for gender in ("female", "male")
}

_WORD = r"\p{LC}\p{Nd}_"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}{1,4}+"
_TITLE = rf"(?:{'|'.join(ALL_TITLES)})\.? "
_HYPHENATED_SUFFIX = r"(?:-\p{Lu}\p{LC}{1,30}+)?"
_GIVEN_NAME = f"(?:{'|'.join(name for names in GIVEN_NAMES.values() for name in names)}){_HYPHENATED_SUFFIX}"
_NAME = r"(?:O'|Mc|Mac)?\p{Lu}(?:\p{Ll}{1,30}+|\p{Lu}{3,30}+)" + _HYPHENATED_SUFFIX

# The first pattern that fits decides. A card number counts whatever its check digit, since a typo hides nothing.
PATTERNS = {
    "email": rf"[{_WORD}][{_WORD}.%+-]{{0,254}}+@(?:[{_WORD}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,63}}+",
    "ipv6": rf"\p{{XDigit}}{{4}}(?:(?::{_HEX}){{7}}|(?::{_HEX}){{0,5}}:(?::{_HEX}){{1,6}})",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"(?<!\d\.)(?:\d{16}|\d{4}(?:[ -]\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
        r"|\+\d{1,3}(?:[ -]?\(\d{1,4}\))?(?:[ -]?\d){7,12}(?!\.\d)"
        r"|0\d(?:[ .]\d\d){4}|0\d{2,4}[ /-]\d{3,4} ?\d{3,4}"
    ),
    "iban": r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    NAME_KIND: rf"{_TITLE}{_NAME}(?: {_NAME})?|(?:{_GIVEN_NAME} ){{1,2}}{_NAME}",
}
NUMBER_KINDS = ("card", "ssn", "phone", "iban")

# Lookaheads let an ordinary word skip all the patterns that begin with a digit or a capital.
_NUMERIC_PATTERN = "|".join(PATTERNS[kind] for kind in ("ipv4", "card", "ssn", "phone"))
_MENTION_PATTERN_PREFIX = (
    rf"(?<![{_WORD}])(?:{PATTERNS['email']}|{PATTERNS['ipv6']}|(?=[\d+(])(?:{_NUMERIC_PATTERN})"
    rf"|(?=\p{{Lu}})(?:{PATTERNS['iban']}|{PATTERNS[NAME_KIND]}"
)
_MENTION_PATTERN_SUFFIX = rf"))(?![{_WORD}])"


def find_mentions(text: Column) -> Column:
    """The mentions of a text, in order.

    A person is spotted by a title, or by a known given name before another name. Once that has happened anywhere in
    the text, each word of the name also counts where it stands alone.
    """

    def with_lone_names(mentions: Column) -> Column:
        again = regexp_extract_all(text, _build_mention_pattern(mentions), 0)
        return when(exists(mentions, _is_name), again).otherwise(mentions)

    return let(_extract_full_mentions(text), with_lone_names)


def replace_mentions(text: Column, mentions: Column, replacements: Column) -> Column:
    """The text with each of its ``mentions`` exchanged for the replacement at the same position."""
    # The text must be cut by the very pattern that found the mentions, and that came from the full names alone.
    gaps = split(
        text,
        _build_mention_pattern(
            when(exists(mentions, _is_name), _extract_full_mentions(text)).otherwise(
                mentions
            )
        ),
    )
    return array_join(
        zip_with(gaps, replacements, lambda gap, new: concat_ws("", gap, new)), ""
    )


def mention_parts(mention: Column) -> Column:
    """``(written, kind, value, gender)`` for each part of a mention: the words of a name, or else the whole.

    ``value`` is the entity, the same however it is written. A title is no entity and has a null value.
    """

    def part(written: Column, kind: Column, value: Column, gender: Column) -> Column:
        return struct(
            written.alias("written"),
            kind.alias("kind"),
            value.alias("value"),
            gender.alias("gender"),
        )

    words = split(mention, " ")
    title = btrim(words[0], lit("."))

    def name_part(word: Column, i: Column) -> Column:
        follows_title = (i == 1) & (size(words) == 3)
        known = [
            when(substring_index(word, "-", 1).isin(names), gender)
            for gender, names in GIVEN_NAMES.items()
        ]
        titled = [
            when(follows_title & title.isin(TITLES[gender]), gender)
            for gender in GIVEN_NAMES
        ]
        value = when((i > 0) | ~title.isin(ALL_TITLES), lower(word))
        return part(word, lit(NAME_KIND), value, coalesce(*known, *titled))

    def parts(kind: Column) -> Column:
        whole = part(
            mention, kind, _normalize_mention(mention, kind), lit(None).cast("string")
        )
        return when(kind == NAME_KIND, transform(words, name_part)).otherwise(
            array(whole)
        )

    kinds = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PATTERNS.items()
        if kind != NAME_KIND
    ]
    return let(coalesce(*kinds, lit(NAME_KIND)), parts)


def _normalize_mention(mention: Column, kind: Column) -> Column:
    """Numbers lose their separators, and a phone number also its country code and trunk prefix."""
    national = regexp_replace(regexp_replace(mention, r"^\+\d{1,3}\b|\D", ""), "^0", "")
    return (
        when(kind == "phone", right(national, lit(10)))
        .when(kind.isin(*NUMBER_KINDS), regexp_replace(mention, "[ -]", ""))
        .otherwise(lower(mention))
    )


def _extract_full_mentions(text: Column) -> Column:
    return regexp_extract_all(
        text, lit(_MENTION_PATTERN_PREFIX + _MENTION_PATTERN_SUFFIX), 0
    )


def _is_name(mention: Column) -> Column:
    return ~mention.rlike(r"[\d@:]")


def _name_words(mentions: Column) -> Column:
    names = F.filter(mentions, _is_name)
    words = flatten(transform(names, lambda name: split(replace(name, lit(".")), " ")))
    return array_except(words, split(lit(" ".join(ALL_TITLES)), " "))


def _build_mention_pattern(mentions: Column) -> Column:
    """Longer names come first, so that a double name is not taken for its first half."""
    lone_names = sort_array(_name_words(mentions), asc=False)
    return concat(
        concat_ws("|", lit(_MENTION_PATTERN_PREFIX), lone_names),
        lit(_MENTION_PATTERN_SUFFIX),
    )
