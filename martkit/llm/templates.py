"""Normalize text to a template, replacing numbers, names and units with typed placeholders."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract_all, regexp_replace

# Placeholder ids. Every other template token is the hash of its lowercased text.
NUMBER, NAME, UNIT = 1, 2, 3
IS_SLOT = f"BETWEEN {NUMBER} AND {UNIT}"

NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of money, time, length, mass, volume and energy that are pluralized by adding "s".
_COUNTABLE_UNITS = (
    """dollar cent euro pound rupee second minute hour day week month year millimeter
    centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre milligram gram
    kilogram ton tonne ounce milliliter liter millilitre litre cup pint quart gallon degree calorie
    joule watt volt""".split()
)
UNITS = (
    *_COUNTABLE_UNITS,
    *(f"{unit}s" for unit in _COUNTABLE_UNITS),
    *"inch inches foot feet percent yen usd eur gbp sec min hr hrs mm cm m km ft mph".split(),
    *"mg g kg lb lbs oz ml l % $ € £ ¥ °".split(),
)
# English words that are capitalized only because they start a sentence, and so are not names.
SENTENCE_OPENERS = (
    """a after all an and answer are as at before both but by calculate can compute
    did do does during each every find for from given he her his how if in is it its let of on
    question she since so solve suppose that the their then there these they this to was we what
    when where which while who why with you""".split()
)

# Scripts written without spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"฀-໿က-႟ក-៿぀-ヿ" r"㐀-鿿豈-﫿\x{20000}-\x{3FFFF}"
_DIGITS = r"[0-9]++(?:[.,:/][0-9]++)*+"
_LETTERS = rf"(?:[a-zA-Z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]])++"
_TOKEN = f"{_LETTERS}|{_DIGITS}|[%$€£¥°{_UNSPACED_SCRIPTS}]"
_CURRENCY_AMOUNT = rf"([$€£¥]) ?({_DIGITS}(?: (?i:thousand|million|billion)\b)?)"


def with_template(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``tokens``, ``template``, ``values`` and ``starts``.

    All are integer arrays. For each template element, ``values`` holds the hash of its first token
    and ``starts`` holds that token's index. Case, whitespace and punctuation are ignored. A token
    is a word, or one character of a script without spaces. A run of capitalized words collapses to
    one name, and a run of numerals to one number. Currency symbols are moved after the amount, to
    match the position of other units.
    """

    def to_sql_list(words: Iterable[str]) -> str:
        return ", ".join(f"'{word}'" for word in words)

    def collapse_placeholder_runs(column: str) -> str:
        is_continuation = (
            f"kinds[at] {IS_SLOT} AND at > 0 AND kinds[at] = kinds[at - 1]"
        )
        return f"filter({column}, (one, at) -> NOT ({is_continuation}))"

    placeholder_expr = rf"""CASE
        WHEN word IN ({to_sql_list(UNITS)}) THEN {UNIT}
        WHEN word < ':' OR word IN ({to_sql_list(NUMBER_WORDS)}) THEN {NUMBER}
        WHEN word != written AND word NOT IN ({to_sql_list(SENTENCE_OPENERS)})
            AND written RLIKE r'^\p{{Lu}}\p{{Ll}}' THEN {NAME}
        ELSE xxhash64(word) END"""
    passthrough_cols = [column for column in df.columns if column != "text"]
    normalized_text = regexp_replace("text", _CURRENCY_AMOUNT, " $2 $1")
    return (
        df.withColumn("spellings", regexp_extract_all(normalized_text, lit(_TOKEN), 0))
        .withColumn("words", expr("transform(spellings, written -> lower(written))"))
        .selectExpr(
            *passthrough_cols,
            "transform(words, word -> xxhash64(word)) AS tokens",
            f"zip_with(spellings, words, (written, word) -> {placeholder_expr}) AS kinds",
        )
        .selectExpr(
            *passthrough_cols,
            "tokens",
            f"{collapse_placeholder_runs('kinds')} AS template",
            f"{collapse_placeholder_runs('tokens')} AS values",
            f"{collapse_placeholder_runs('transform(kinds, (kind, place) -> place)')} AS starts",
        )
    )
