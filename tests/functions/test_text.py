from martkit.functions import text
from martkit.functions.stemming import stem
from tests.support import evaluate

# word:stem pairs, based on the examples in Porter's paper.
STEMS = """caresses:caress ponies:poni caress:caress cats:cat feed:feed agreed:agre bled:bled
    plastered:plaster motoring:motor sing:sing conflated:conflat troubled:troubl sized:size
    hopping:hop falling:fall hissing:hiss failing:fail filing:file happy:happi sky:sky
    relational:relat conditional:condit rational:ration digitizer:digit operator:oper
    hopefulness:hope sensibility:sensibl triplicate:triplic formative:form goodness:good
    allowance:allow airliner:airlin replacement:replac adjustment:adjust adoption:adopt
    communism:commun effective:effect probate:probat rate:rate cease:ceas controlling:control
    roll:roll generalizations:gener oscillators:oscil engineering:engin engineers:engin
    employment:employ opinion:opinion is:is s3:s3 données:donné résumés:résumé cafés:café
    ec2s:ec2 naïvely:naïv データ:データ"""


def test_stem_matches_porter_algorithm(spark):
    expected = dict(pair.split(":") for pair in STEMS.split())
    assert (
        dict(zip(expected, evaluate(spark, stem("x"), list(expected)), strict=True))
        == expected
    )


def test_stem_handles_very_long_words(spark):
    stems = ["ba" * 25 + "k", "ba" * 100_000 + "k"]
    assert (
        evaluate(spark, stem("x"), [f"{word_stem}izations" for word_stem in stems])
        == stems
    )


def test_place_name_initials_use_uppercase_not_titlecase(spark):
    normalized = evaluate(
        spark, text.normalize_place_name("x"), ["ǆa", " éVRY-sud ,fR", "", None]
    )
    assert normalized == ["Ǆa", "Évry-sud, Fr", "", None]


def test_terms_extracts_unicode_alphanumeric_tokens(spark):
    texts = ["Café_crème, C++ 3x!", "データ分析🙂ok", "İstanbul", " - ", None]
    expected = [
        ["café", "crème", "c", "3x"],
        ["データ分析", "ok"],
        ["İstanbul".lower()],
        [],
        None,
    ]
    assert evaluate(spark, text.terms("x"), texts) == expected


def test_contains_any_word_respects_word_boundaries(spark):
    titles = ["(ENGINEER)", "engineers", "engineer_2", "éengineer", "data-engineer"]
    actual = evaluate(spark, text.contains_any_word("x", ["engineer"]), titles)
    assert actual == [True, False, False, False, True]


def test_extract_first_integer_falls_back_to_later_patterns(spark):
    integer_col = text.extract_first_integer("x", [r"(\d+) years", r"exp: (\d+)"])
    assert evaluate(spark, integer_col, ["exp: 2, 5 years", "exp: 2", "none"]) == [
        5,
        2,
        None,
    ]


def test_split_distinct_items_lowercases_and_deduplicates(spark):
    assert evaluate(spark, text.split_distinct_items("x"), [" SQL,sql ,,É", ""]) == [
        ["sql", "é"],
        [],
    ]
