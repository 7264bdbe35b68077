"""Porter stemmer for English, based on "An algorithm for suffix stripping" (1980).

Each step is a regex replacement on a single lowercase word, so stemming runs inside the JVM.
"""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import length, regexp_replace, when

from martkit.functions.columns import ColumnOrName, to_column

# English words that are too common to help distinguish documents.
STOP_WORDS = frozenset(
    """a about all an and any are as at be been but by can do for from has have if in into is it
    its no not of on or our so such that the their then there these they this to was we were what
    which who will with you your""".split()
)

# A "y" that acts as a consonant is temporarily encoded as "Y" while the rules are applied.
_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
# Stems that contain a vowel, and stems with Porter measure (vowel-consonant transitions) > 0 and
# > 1. Possessive quantifiers keep matching linear in the length of the word.
_THROUGH_FIRST_VOWELS = f"{_CONSONANT}*+{_VOWEL}++"
_MEASURE_GT_0 = f"{_THROUGH_FIRST_VOWELS}{_CONSONANT}.*"
_MEASURE_GT_1 = f"{_THROUGH_FIRST_VOWELS}{_MEASURE_GT_0}"
# A single-syllable stem ending in consonant-vowel-consonant, such as "hop".
_SHORT_CVC_STEM = f"{_CONSONANT}+{_VOWEL}[^aeiouywxY]"

# Suffixes for steps 2 to 4 of the paper, keyed by their replacement.
_STEP_2_SUFFIXES = {
    "ate": "ational ation ator",
    "tion": "tional",
    "ence": "enci",
    "ance": "anci",
    "ize": "izer ization",
    "able": "abli",
    "al": "alli alism aliti",
    "ent": "entli",
    "e": "eli",
    "ous": "ousli ousness",
    "ive": "iveness iviti",
    "ful": "fulness",
    "ble": "biliti",
}
_STEP_3_SUFFIXES = {"ic": "icate iciti ical", "al": "alize", "": "ative ful ness"}
_STEP_4_SUFFIXES = {
    "": "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
}


def _build_suffix_rules(
    step_suffixes: Mapping[str, str], stem_pattern: str
) -> Iterator[tuple[str, str]]:
    """Yield rules that mark the longest suffix, replace it if the stem matches, then unmark it."""
    suffix_pattern = (
        "|".join(step_suffixes.values())
        .replace(" ", "|")
        .replace("|ion|", "|(?<=[st])ion|")
    )
    yield f"({suffix_pattern})$", "-$1"
    for replacement, suffixes in step_suffixes.items():
        yield f"^({stem_pattern})-(?:{suffixes.replace(' ', '|')})$", f"$1{replacement}"
    yield "-", ""


_STEMMING_RULES = (
    ("(^|[aeiou])y", "$1Y"),
    ("(?<=ss|i)es$|(?<!s)s$", ""),
    (f"^(?!.*eed$)({_THROUGH_FIRST_VOWELS}.*)(?:ed|ing)$", "$1-"),
    (f"^({_MEASURE_GT_0})eed$", "$1ee"),
    (f"(at|bl|iz|^{_SHORT_CVC_STEM})-$", "$1e"),
    (r"([^aeiouylsz])\1-$|-$", "$1"),
    (f"^({_THROUGH_FIRST_VOWELS}.*)[yY]$", "$1i"),
    *_build_suffix_rules(_STEP_2_SUFFIXES, _MEASURE_GT_0),
    *_build_suffix_rules(_STEP_3_SUFFIXES, _MEASURE_GT_0),
    *_build_suffix_rules(_STEP_4_SUFFIXES, _MEASURE_GT_1),
    (f"^(?=.*e$)(?!{_SHORT_CVC_STEM}e$)({_MEASURE_GT_0})e$", "$1"),
    (f"^(?=.*ll$)({_MEASURE_GT_1})l$", "$1"),
    ("Y", "y"),
)


def stem(word: ColumnOrName) -> Column:
    """Stem a lowercase alphanumeric word, treating anything but a, e, i, o, u, y as a consonant.

    As in Porter's reference implementations, words of one or two characters are left unchanged.
    """
    word = stemmed = to_column(word)
    for pattern, replacement in _STEMMING_RULES:
        stemmed = regexp_replace(stemmed, pattern, replacement)
    return when(length(word) > 2, stemmed).otherwise(word)
