"""Reference data for personal names in each Unicode script."""

import unicodedata
from dataclasses import dataclass

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
GIVEN_NAME = "given_name"
SURNAME = "surname"

# Honorifics, keyed by the kind of given name that follows them.
TITLES = {
    FEMALE_NAME: "Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Srta Госпожа Κυρία",
    MALE_NAME: "Mr Sir Monsieur Herr Herrn Señor Sr Господин Κύριος",
    GIVEN_NAME: "Dr Prof",
}


@dataclass(frozen=True)
class Script:
    """A script's letters, plus common names and typical suffixes for each kind of name."""

    vowels: str
    consonants: str
    names: dict[str, str]
    endings: dict[str, str]


SCRIPTS = {
    "LATIN": Script(
        "aeiou",
        "bcdfghjklmnprstvz",
        {
            FEMALE_NAME: "alice amanda anna barbara camille carmen claire claudia elizabeth emily "
            "emma fatima isabel jane jennifer jessica julia laura linda lisa lucía margaret maria "
            "marie mary monika nathalie olivia patricia priya sabine sarah sophie susan ursula",
            MALE_NAME: "ahmed andrew antonio carlos charles daniel david françois george hans "
            "jacques james javier john josé joseph juan jürgen kevin klaus luis matthew michael "
            "miguel nicolas paul peter pierre rahul richard robert stefan thomas william wolfgang",
            SURNAME: "anderson becker bernard brown davis dubois fernández fischer garcía gonzález "
            "johnson jones lefebvre lópez miller moreau müller rossi schmidt silva smith wilson",
        },
        {
            FEMALE_NAME: "na lia ra",
            MALE_NAME: "n rd lo",
            GIVEN_NAME: "s l",
            SURNAME: "son ner rez",
        },
    ),
    "CYRILLIC": Script(
        "аеиоу",
        "бвгдзклмнпрст",
        {
            FEMALE_NAME: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE_NAME: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
            SURNAME: "волков иванов козлов кузнецов лебедев морозов петров попов смирнов соколов",
        },
        {
            FEMALE_NAME: "на ния",
            MALE_NAME: "н слав",
            GIVEN_NAME: "ша",
            SURNAME: "нов лев кин",
        },
    ),
    "GREEK": Script(
        "αεηιο",
        "βγδκλμνπρτ",
        {
            FEMALE_NAME: "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία",
            MALE_NAME: "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
            SURNAME: "αντωνίου βασιλείου γεωργίου δημητρίου νικολάου οικονόμου",
        },
        {
            FEMALE_NAME: "νία λη",
            MALE_NAME: "νος της",
            GIVEN_NAME: "λ",
            SURNAME: "νίου λάου",
        },
    ),
}

GIVEN_NAME_KINDS = {
    name: kind
    for script in SCRIPTS.values()
    for kind in (FEMALE_NAME, MALE_NAME)
    for name in script.names[kind].split()
}
TITLE_KINDS = {
    title: kind for kind, titles in TITLES.items() for title in titles.split()
}


def script_name(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]
