"""Made-up values that look like a given one: of the same kind, format, script and gender. Built-in functions only.

Every choice is drawn from a ``seed`` column, so the same seed always gives the same value.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    get,
    initcap,
    left,
    lit,
    log2,
    lpad,
    pmod,
    regexp_count,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from pairwell.llm.columns import let
from pairwell.llm.person_names import FEMALE_FAMILY_NAME, SCRIPTS, Script
from pairwell.llm.personal_data import NAME_KIND, NUMBER_KINDS

# From this attempt on, an address may have octets of other lengths; there are few addresses like 1.2.3.4.
ANY_OCTET_ATTEMPT = 6


def generate_surrogate(
    kind: Column, value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """A value of the same form as an entity's. Later attempts draw from a wider range."""
    by_kind = {
        "email": _fake_email(value, seed),
        "ipv6": _randomize_chars(value, seed, {r"\p{XDigit}": "0123456789abcdef"}),
        "ipv4": _fake_ipv4(value, seed, attempt),
        "card": let(
            concat(left(value, lit(2)), _random_digits(F.length(value) - 3, seed)),
            _with_luhn_digit,
        ),
        "ssn": concat(_random_char("12345", seed, -1), _random_digits(lit(8), seed)),
        "phone": concat(
            _random_char("23456789", seed, -1),
            _random_digits(F.length(value) - 1, seed),
        ),
        "iban": _fake_iban(value, seed),
        NAME_KIND: coalesce(
            *(
                _fake_name(script, value, gender, seed, attempt)
                for script in SCRIPTS.values()
            )
        ),
    }
    return coalesce(*(when(kind == name, made_up) for name, made_up in by_kind.items()))


def match_mention_format(written: Column, kind: Column, value: Column) -> Column:
    """Write ``value`` with the separators, prefix and capitals of one mention."""
    characters = split(written, "")

    def from_the_right(character: Column, i: Column) -> Column:
        place = regexp_count(substr(written, i + 1), lit(r"\w"))
        is_of_value = character.rlike(r"\w") & (place <= F.length(value))
        return when(is_of_value, substring(value, -place, 1)).otherwise(character)

    def in_case(new: Column, i: Column) -> Column:
        return when(get(characters, i).rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    return (
        when(
            kind == NAME_KIND,
            when(written == upper(written), upper(value)).otherwise(initcap(value)),
        )
        .when(
            kind.isin(*NUMBER_KINDS),
            array_join(transform(characters, from_the_right), ""),
        )
        .otherwise(array_join(transform(split(value, ""), in_case), ""))
    )


def _seeded_randint(
    seed: Column, number: Column | int, n_choices: Column | int
) -> Column:
    return pmod(xxhash64(seed, lit(number)), lit(n_choices)).cast("int")


def _random_char(characters: str, seed: Column, number: Column | int) -> Column:
    return substring(
        lit(characters), _seeded_randint(seed, number, len(characters)) + 1, 1
    )


def _random_digits(length: Column, seed: Column) -> Column:
    return array_join(
        transform(
            sequence(lit(1), length), lambda i: _random_char(string.digits, seed, i)
        ),
        "",
    )


def _randomize_chars(value: Column, seed: Column, alphabets: dict[str, str]) -> Column:
    """Redraw each character from the alphabet of the first pattern that it matches; others stay."""

    def redraw(character: Column, i: Column) -> Column:
        drawn = (
            when(character.rlike(pattern), _random_char(alphabet, seed, i))
            for pattern, alphabet in alphabets.items()
        )
        return coalesce(*drawn, character)

    return array_join(transform(split(value, ""), redraw), "")


def _fake_email(value: Column, seed: Column) -> Column:
    """Only the punctuation and the top-level domain stay."""
    alphabets = {r"\p{Nd}": string.digits} | {
        s.letters: s.consonants + s.vowels for s in SCRIPTS.values()
    }
    scrambled = _randomize_chars(regexp_replace(value, "[^.]+$", ""), seed, alphabets)
    return concat(scrambled, substring_index(value, ".", -1))


def _fake_ipv4(value: Column, seed: Column, attempt: Column) -> Column:
    def redraw(octet: Column, i: Column) -> Column:
        width = when(attempt < ANY_OCTET_ATTEMPT, F.length(octet)).otherwise(0)
        return (
            lit([1, 1, 10, 100])[width]
            + _seeded_randint(seed, i, lit([254, 9, 90, 155])[width])
        ).cast("string")

    return array_join(transform(split(value, r"\."), redraw), ".")


def _with_luhn_digit(number: Column) -> Column:
    def worth(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(number), ""), worth), lit(0), lambda a, b: a + b
    )
    return concat(number, pmod(-total, lit(10)).cast("string"))


def _fake_iban(value: Column, seed: Column) -> Column:
    """The country stays, and the check digits are right for the new account."""
    country = left(value, lit(2))

    def append(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def checked(account: Column) -> Column:
        remainder = aggregate(
            split(concat(account, country, lit("00")), ""), lit(0), append
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

    alphabets = {r"\d": string.digits, r"\D": string.ascii_uppercase}
    return let(_randomize_chars(substr(value, lit(5)), seed, alphabets), checked)


def _fake_name(
    script: Script, value: Column, gender: Column, seed: Column, attempt: Column
) -> Column:
    """At first a common given name of that gender, if it is a given name; else syllables and a fitting ending."""

    def one_of(words_by_style: dict[str, str], style: Column) -> Column:
        choices = coalesce(
            *(
                when(style == name, words.lower())
                for name, words in words_by_style.items()
            )
        )
        return let(
            split(choices, " "),
            lambda words: get(words, _seeded_randint(seed, 0, size(words))),
        )

    def syllable(i: Column) -> Column:
        return concat(
            _random_char(script.vowels, seed, 2 * i),
            _random_char(script.consonants, seed, 2 * i + 1),
        )

    is_female = value.rlike(FEMALE_FAMILY_NAME) & lit("family_female" in script.endings)
    style = coalesce(gender, when(is_female, "family_female").otherwise("family"))
    syllables = array_join(
        transform(sequence(lit(1), log2(attempt + 2).cast("int")), syllable), ""
    )
    invented = concat(
        _random_char(script.consonants, seed, 1),
        syllables,
        one_of(script.endings, style),
    )
    common = when(attempt < 2, one_of(script.given_names, gender))
    return when(value.rlike(script.letters), coalesce(common, invented))
