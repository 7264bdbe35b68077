"""Distinguish random strings from ordinary identifiers with two character-level Markov chains.

Training and scoring use only built-in Spark functions. The model is a single table of
log-likelihood ratios whose size depends only on the alphabet.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    initcap,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    replace,
    sequence,
    split,
    substr,
    transform,
    upper,
    xxhash64,
)

from martkit.functions.columns import bind_once
from martkit.llm.corpus import select_id_and_text
from martkit.sources import files

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Alphabets for synthetic keys: hexadecimal, base32, base36, base62 and base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Words that are common in source code identifiers and paths.
IDENTIFIER_WORDS = (
    """abstract access account adapter add address all and application array async
    attribute authentication backend backup base batch block body buffer build button by cache
    callback change channel check class click client close column command component config
    connection container content context controller convert copy count create current data database
    date debug default delete description directory display document download element empty enable
    end engine entry environment equal error event exception execute export factory field file
    filter find first folder for format from function get global graph group handler has header
    height helper home host http id image index input insert instance interface invalid is item job
    join json key label last layout length level library limit line link list listener load local
    lock log manager map max message method minimum model module name network new next node null
    number object of offset open option order output package page parameter parse path pixel
    policy pool process project property provider public query queue range read record remove
    request resource response result retry row run schema search security select server service
    session set size socket source start state status storage stream string sum support switch
    system table task template test text thread timeout to type unknown update url user util
    validate value version view widget width window with worker write zone""".split()
)

# State 0 represents both the start of a string and any character outside the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_SMOOTHING = 0.02
_THREE_WORDS = r"[a-z]++(?:[^a-z]++[a-z]++){0,2}"


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each state transition in random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> Self:
        """Fit both chains to rows of ``sample`` and ``is_random``. Rows with a null are ignored."""
        transitions = samples.select(
            "is_random", explode(_encode_transitions(col("sample"))).alias("step")
        )
        counts = {True: Counter(), False: Counter(), None: Counter()}
        for is_random, transition, count in (
            transitions.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][transition] = count
        probabilities = zip(
            _smoothed_probabilities(counts[True]),
            _smoothed_probabilities(counts[False]),
            strict=True,
        )
        return cls(
            tuple(
                round(math.log(p_random / p_ordinary), 2)
                for p_random, p_ordinary in probabilities
            )
        )

    def score(self, candidate: Column) -> Column:
        """Return the log-likelihood ratio of a string in nats; positive means random."""
        log_ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return aggregate(
            _encode_transitions(candidate),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def load_or_fit_model(documents: DataFrame, path: str | None = None) -> RandomnessModel:
    """Load the model at ``path`` if it exists; otherwise fit one and save it there, if given."""
    spark = documents.sparkSession
    if path and files.exists(spark, path):
        return RandomnessModel(tuple(json.loads(files.read_text(spark, path))))
    model = RandomnessModel.train(build_training_samples(documents))
    if path:
        files.write_text_atomic(spark, path, json.dumps(model.log_ratios))
    return model


def _encode_transitions(text: Column) -> Column:
    """Encode each character transition as an integer, including the one from the start state."""
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    return bind_once(
        transform(characters, lambda character: position(character, lit(ALPHABET))),
        lambda states: transform(
            states,
            lambda state, i: coalesce(get(states, i - 1), lit(0)) * _NUM_STATES + state,
        ),
    )


def _smoothed_probabilities(counts: Counter) -> list[float]:
    """Convert transition counts to probabilities, mixed with a uniform prior to avoid zeros."""
    probabilities = []
    for state in range(_NUM_STATES):
        row = [
            counts[state * _NUM_STATES + next_state] + 1 / _NUM_STATES
            for next_state in range(_NUM_STATES)
        ]
        total = sum(row)
        probabilities += [
            (1 - _SMOOTHING) * count / total + _SMOOTHING / _NUM_STATES for count in row
        ]
    return probabilities


def build_training_samples(
    documents: DataFrame,
    max_samples: int = 10_000,
    sampled_documents: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Build synthetic training data for a corpus that has no labelled secrets.

    Generates up to ``max_samples`` each of random keys, identifiers built from common programming
    words, and identifiers built from corpus words. The last group stops the corpus's languages from
    scoring as random, and comes from a hash-based sample of about ``sampled_documents`` documents.
    """
    sample_ids = documents.sparkSession.range(
        seed * max_samples, (seed + 1) * max_samples
    )
    texts = select_id_and_text(documents)
    bucket = _pseudorandom_index(
        max(1, texts.count()), col("doc_id"), col("text"), lit(seed)
    )
    corpus_phrases = (
        texts.where(bucket < sampled_documents)
        .select(explode(regexp_extract_all(lower("text"), lit(_THREE_WORDS), 0)))
        .select(xxhash64("col").alias("id"), split("col", "[^a-z]+").alias("words"))
        .orderBy("id")
        .limit(max_samples)
    )
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    sampled_words = (
        vocabulary[_pseudorandom_index(len(IDENTIFIER_WORDS), col("id"), lit(n))]
        for n in range(3)
    )
    phrases = corpus_phrases.union(
        sample_ids.withColumn("words", array(*sampled_words))
    )
    identifiers = phrases.select(
        _generate_identifier(col("words"), col("id")), lit(False)
    )
    keys = sample_ids.select(_key(col("id")), lit(True))
    return identifiers.union(keys).toDF("sample", "is_random")


def _pseudorandom_index(n_choices: Column | int, *seeds: Column) -> Column:
    return pmod(xxhash64(*seeds), lit(n_choices))


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Join words into an identifier, using a common naming style selected by ``seed``."""
    pascal_case = replace(initcap(array_join(words, " ")), lit(" "))
    number = array(
        _pseudorandom_index(20, seed),
        1990 + _pseudorandom_index(45, seed),
        _pseudorandom_index(10**8, seed),
    )[_pseudorandom_index(3, seed)]
    styles = [
        *(array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(upper(array_join(words, separator)) for separator in ("", "_")),
        *(
            concat_ws(separator, words[0], number, F.slice(words, 2, 2))
            for separator in "_-/"
        ),
        pascal_case,
        concat(lower(pascal_case.substr(1, 1)), substr(pascal_case, lit(2))),
        concat(pascal_case, number),
        replace(initcap(array_join(words, " ")), lit(" "), lit("-")),
    ]
    return array(*styles)[_pseudorandom_index(len(styles), seed, lit("style"))]


def _key(seed: Column) -> Column:
    """Generate a key of 16 to 47 characters, sampled uniformly from one of ``KEY_ALPHABETS``."""
    alphabet = lit(list(KEY_ALPHABETS))[_pseudorandom_index(len(KEY_ALPHABETS), seed)]
    characters = transform(
        sequence(lit(1), 16 + _pseudorandom_index(32, seed)),
        lambda i: substr(
            alphabet, _pseudorandom_index(length(alphabet), seed, i) + 1, lit(1)
        ),
    )
    return array_join(characters, "")
