"""Per-script reference data for detecting person names and generating surrogate names."""

from typing import NamedTuple


class Script(NamedTuple):
    """Name data for one writing system.

    ``given_names`` and ``endings`` are keyed by style: female, male, family and, where it differs, family_female.
    """

    letters: str
    consonants: str
    vowels: str
    given_names: dict[str, str]
    endings: dict[str, str]


# Common given names (excluding those that are also ordinary words) and typical name suffixes.
SCRIPTS = {
    "cyrillic": Script(
        r"\p{IsCyrillic}",
        "бвгдзклмнпрст",
        "аеиоу",
        {
            "female": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
            "male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        },
        {
            "female": "ия ана ила",
            "male": "ий ан им",
            "family": "ов ин ский",
            "family_female": "ова ина ская",
        },
    ),
    "greek": Script(
        r"\p{IsGreek}",
        "βγδθκλμνπρστ",
        "αειο",
        {
            "female": "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
            "male": "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος",
        },
        {
            "female": "ία ίνα",
            "male": "ιος ίας",
            "family": "άκης ίδης",
            "family_female": "άκη ίδου",
        },
    ),
    "latin": Script(
        r"\p{L}",
        "bdfghklmnprstv",
        "aeiou",
        {
            "female": (
                "Alice Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma "
                "Fatima Giulia Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María "
                "Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan Ursula"
            ),
            "male": (
                "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François George Giovanni Hans Jacques James "
                "Javier Jean John José Joseph Juan Jürgen Klaus Luis Manuel Marco Matthew Michael Miguel Mohammed "
                "Nicolas Paul Pedro Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
            ),
        },
        {
            "female": "ia ina elle ette",
            "male": "o an us ert",
            "family": "son er ley man ez ini",
        },
    ),
}
FEMALE_FAMILY_NAME = "(?:ва|на|ая|ου|η|ού|ή)$"

# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Srta Госпожа Κυρία".split(),
    "male": "Mr Herr Herrn Monsieur Sr Señor Господин Κύριος".split(),
    None: "Dr Prof Mx".split(),
}
