"""Reference data and helpers for detecting person names and generating synthetic ones."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

from opstally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

ChoiceFn = Callable[[Sequence], object]

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        aisha alice amanda anna anne barbara camille carmen catherine charlotte claire claudia elena
        elizabeth emily emma fatima françoise hannah isabel isabelle jane jennifer jessica julia
        karen laura linda lisa lucía margaret maria marie mary maría monika nathalie olga olivia
        patricia petra priya sabine sarah sofía sophie susan ursula""".split(),
    (
        "LATIN",
        "male",
    ): """
        ahmed alejandro andreas andrew antoine antonio brian carlos charles christopher daniel david
        diego francisco françois george hans hiroshi ivan jacques james javier jean john joseph josé
        juan jürgen kevin klaus luis manuel matthew michael michel miguel mohammed muhammad nicolas
        omar paul pedro peter philippe pierre rahul richard robert stefan steven thomas william
        wolfgang""".split(),
    (
        "CYRILLIC",
        "female",
    ): """
        анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна""".split(),
    (
        "CYRILLIC",
        "male",
    ): """
        александр алексей андрей владимир дмитрий иван максим михаил николай сергей""".split(),
    ("GREEK", "female"): "αγγελική βασιλική δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    (
        "GREEK",
        "male",
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης".split(),
    ("ARABIC", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("ARABIC", "male"): "أحمد إبراهيم خالد محمد محمود مصطفى يوسف".split(),
}

GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

# Titles that precede a name, mapped to the gender they imply.
TITLES = {
    title: gender
    for gender, titles in {
        "female": """Mrs Ms Miss Madame Mme Mlle Frau Señora Sra Srta Госпожа госпожа Κυρία κυρία
            السيدة الدكتورة الأستاذة גברת श्रीमती""",
        "male": """Mr Monsieur Herr Herrn Señor Sr Господин господин Κύριος κύριος
            السيد الدكتور الأستاذ מר श्री""",
        None: "Dr Prof",
    }.items()
    for title in titles.split()
}

# Chinese titles, which follow the name, and the most common family names, which come first.
HAN_TITLES = {"先生": "male", "女士": "female", "小姐": "female"} | dict.fromkeys(
    ["博士", "教授", "医生", "老师"]
)
HAN_FAMILY_NAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许邓韩冯曹"
    "彭曾肖田董潘袁蔡蒋余杜叶程魏苏吕丁任卢姚沈钟姜崔谭陆范汪廖石"
)

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "je m'appelle",
    "ich heiße",
    "me llamo",
    "меня зовут",
    "اسمي",
)

# Particles that may precede a family name. They are preserved when the name is replaced.
PARTICLES = "al bin da de del den der di du la le van von".split()

# Context words before or after a capitalized word pair that indicate a person name.
CUES_BEFORE = frozenset(
    "attn author contact dear name patient regards signed sincerely".split()
)
CUES_AFTER = frozenset("< aged born jr née phd said says sagte told wrote".split())

# Articles and prepositions that usually precede things and places rather than people.
NON_PERSON_MARKERS = frozenset(
    "a an at in near the das dem den der die im el la las le les los".split()
)

# Words that are often capitalized but are not names, and suffixes that identify longer ones.
COMMON_WORDS = frozenset(
    [*NON_PERSON_MARKERS, *CUES_BEFORE, *map(str.lower, TITLES)]
    + """about after all also and are as before but by for from he hello her hi his how however if
    is it its my no not now of ok on or our please she so sorry thanks that their then there these
    they this to today tomorrow was we well what when while who why with yes yesterday you your
    east great new north san santa south united west
    avenue bank center city college company corp county data group inc institute island lake
    licence license ltd museum policy public river road school service street team version
    """.split()
)
COMMON_WORD_SUFFIXES = tuple(
    "ally tely ntly heit ics ing ity keit ment ness ogy sion tion ung".split()
)

# Family name suffixes that indicate gender. They are preserved when the stem is replaced.
GENDERED_SUFFIXES = "ская ский ова ева ина ов ев ин ος ου ης ας η α".split()

# Per script: consonants, vowels, and given name suffixes by gender.
_PHONEMES_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeiou", {"female": "a", "male": "o"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {"female": "а", "male": "ий"}),
    "GREEK": ("βγδθκλμνπρστφ", "αειου", {"female": "ία", "male": "ιος"}),
    "ARABIC": ("بتجحدرزسفكلمن", "اوي", {"female": "ة"}),
    "HEBREW": ("בגדזחטלסקרש", "אוי", {"female": "ה"}),
    "DEVANAGARI": ("कगजतदनपमरलवस", "ािुेो", {"female": "ा"}),
}
# Common characters in Chinese given names, by gender.
_HAN_GIVEN_NAME_CHARS = {
    "female": "芳娜敏静丽艳娟霞婷玲燕萍梅琳雪慧",
    "male": "伟强磊军洋勇杰涛明超刚平辉鹏飞斌",
}
_FEMALE_SUFFIXES = (
    "a",
    "e",
    "а",
    "я",
    "α",
    "η",
    "ة",
    "ה",
    "ा",
    "ी",
    *_HAN_GIVEN_NAME_CHARS["female"],
)
_HAN_SCRIPT = "CJK"


def detect_script(letter: str) -> str:
    """Return the first word of a letter's Unicode name, such as ``LATIN``."""
    return unicodedata.name(letter, "UNKNOWN").split()[0]


def infer_gender(given_name: str) -> str:
    """Look up the gender of a lowercase given name, falling back to a suffix heuristic."""
    return GENDER_BY_NAME.get(
        given_name, "female" if given_name.endswith(_FEMALE_SUFFIXES) else "male"
    )


def generate_name(script: str, gender: str, length: int, choose: ChoiceFn) -> str:
    """Generate a lowercase given name, or a family name stem if ``gender`` is not female or male.

    A larger ``length`` allows more distinct names; the minimum draws from the common ones. Latin
    names are ASCII-only, so they can also be used in email addresses.
    """
    if script == _HAN_SCRIPT:
        return "".join(
            choose(_HAN_GIVEN_NAME_CHARS.get(gender, HAN_FAMILY_NAMES))
            for _ in range(length)
        )
    if (script, gender) in GIVEN_NAMES:
        common_names, length = GIVEN_NAMES[script, gender], length - 1
        if not length:
            return choose(
                [name for name in common_names if name.isascii()] or common_names
            )
    consonants, vowels, suffixes = _PHONEMES_BY_SCRIPT.get(
        script, _PHONEMES_BY_SCRIPT["LATIN"]
    )
    syllables = [choose(consonants) + choose(vowels) for _ in range(length + 1)]
    return "".join([*syllables, choose(consonants), suffixes.get(gender, "")])


def min_name_length(name: str) -> int:
    """Return the initial ``length`` to pass to ``generate_name`` when replacing this name."""
    return len(name) if detect_script(name[0]) == _HAN_SCRIPT else 1
