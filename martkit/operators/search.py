"""Full-text search: term matching, an inverted index and relevance ranking.

All operations take an array of terms, as produced by ``functions.text.terms``.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    get,
    lit,
    log1p,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from martkit.functions.columns import all_of, any_of
from martkit.functions.stemming import STOP_WORDS, stem
from martkit.functions.text import terms
from martkit.operators.joins import broadcast_if_small, lookup_join, overall
from martkit.plans.lineage import materialise, materialise_and_measure
from martkit.sources.schemas import create_literal_df

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

# A common term has at least 1 / _MAX_COMMON_TERMS of all postings, which caps their number.
_MAX_COMMON_TERMS = 200_000


@dataclass(frozen=True)
class Search:
    """A boolean query of lower-case words: required, alternative, exact phrase and excluded."""

    all_of: Sequence[str] = ()
    any_of: Sequence[str] = ()
    phrase: Sequence[str] = ()
    none_of: Sequence[str] = ()

    def score(self, words: Column) -> Column:
        """Count occurrences of the query words and phrase; null if the document does not match."""
        conditions = [
            array_contains(words, word) for word in (*self.all_of, *self.phrase)
        ]
        conditions += [~array_contains(words, word) for word in self.none_of]
        counts = [
            occurrences(words, word)
            for word in dict.fromkeys((*self.all_of, *self.any_of))
        ]
        if self.any_of:
            conditions.append(
                any_of(array_contains(words, word) for word in self.any_of)
            )
        if self.phrase:
            counts.append(count_phrase_occurrences(words, self.phrase))
            conditions.append(counts[-1] > 0)
        return when(all_of(conditions), sum(counts, lit(0)))

    def words(self) -> set[str]:
        """Return all distinct words in the query, including excluded ones."""
        return set(chain.from_iterable(astuple(self)))

    def translated(self, terms_by_word: Mapping[str, str]) -> "Search":
        """Return a copy with each word replaced by its mapped term, such as its stem."""
        return Search(
            *([terms_by_word[word] for word in words] for words in astuple(self))
        )

    def hits(self, positions: Mapping[str, Column]) -> Column:
        """Like ``score``, but computed from each word's position array in an inverted index."""

        def contains(word: str) -> Column:
            return size(positions[word]) > 0

        def phrase_starts(offset: int, word: str) -> Column:
            return transform(positions[word], lambda position: position - offset)

        conditions = [
            *map(contains, self.all_of),
            *(~contains(word) for word in self.none_of),
        ]
        counts = [
            size(positions[word])
            for word in dict.fromkeys((*self.all_of, *self.any_of))
        ]
        if self.any_of:
            conditions.append(any_of(map(contains, self.any_of)))
        if self.phrase:
            starts = (
                phrase_starts(*indexed_word) for indexed_word in enumerate(self.phrase)
            )
            counts.append(size(reduce(array_intersect, starts)))
            conditions.append(counts[-1] > 0)
        if not counts:
            raise ValueError("an index cannot answer a search that only excludes words")
        return when(all_of(conditions), sum(counts))


def occurrences(words: Column, word: str) -> Column:
    """Count the occurrences of ``word`` in ``words``."""
    return size(words) - size(array_remove(words, word))


def count_phrase_occurrences(words: Column, phrase: Sequence[str]) -> Column:
    """Count the occurrences of ``phrase`` as consecutive elements of ``words``."""
    padded = concat(lit(" "), array_join(words, " "), lit(" "))
    return regexp_count(padded, lit(rf" (?=\Q{' '.join(phrase)}\E )"))


def build_postings(documents: DataFrame, id_column: str, words: str) -> DataFrame:
    """Return one row per ``term`` and document, with ``term_count`` and 1-based ``positions``.

    Each document's words are sorted and grouped within its own row, which avoids a shuffle.
    """
    positions = when(size(words) > 0, sequence(lit(1), size(words)))

    def is_run_end(pos: Column) -> Column:
        return ~equal_null(get("sorted", pos - 1)["term"], get("sorted", pos)["term"])

    def slice_run(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), lit(0))
        return F.slice("sorted", start + 1, end - start)

    return (
        documents.select(id_column, col(words).alias("term"), positions.alias("at"))
        .withColumn("sorted", sort_array(arrays_zip("term", "at")))
        .withColumn("ends", F.filter("at", is_run_end))
        .select(id_column, explode(transform("ends", slice_run)).alias("run"))
        .select(
            col("run")[0]["term"].alias("term"),
            id_column,
            size("run").alias("term_count"),
            col("run.at").alias("positions"),
        )
    )


def document_frequencies(postings: DataFrame) -> DataFrame:
    """Return each ``term`` with its ``document_count``."""
    return postings.groupBy("term").agg(count("*").alias("document_count"))


def join_vocabulary(postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join postings to ``vocabulary``, the output of ``document_frequencies`` plus any columns.

    Common terms are broadcast, so most postings avoid a shuffle. No remaining term is a hot key.
    """
    doc_count = col("document_count")
    vocabulary, (total_postings, min_doc_count) = materialise_and_measure(
        vocabulary, struct(F.sum(doc_count), F.min(doc_count))
    )
    threshold = (total_postings or 0) / _MAX_COMMON_TERMS
    common_terms = broadcast_if_small(vocabulary.where(doc_count >= threshold))
    common_postings = postings.join(common_terms, "term")
    if not total_postings or min_doc_count >= threshold:
        return common_postings
    rare_postings = postings.join(common_terms, "term", "left_anti")
    return common_postings.union(
        rare_postings.join(vocabulary.where(doc_count < threshold), "term")
    )


def stem_words(spark: SparkSession, words: Iterable[str]) -> dict[str, str]:
    """Map each word in a small collection to its stem, ignoring case."""
    words_df = create_literal_df(spark, [(word,) for word in words], "word string")
    return dict(words_df.select("word", stem(lower("word"))).collect())


def stem_query(spark: SparkSession, query: str) -> list[str]:
    """Return the distinct stems of the words in ``query``, excluding stop words."""
    query_df = create_literal_df(spark, [(query,)], "text string")
    stems_df = query_df.select(explode(terms("text")).alias("word")).select(
        "word", stem("word")
    )
    return sorted(
        {stemmed for word, stemmed in stems_df.collect() if word not in STOP_WORDS}
    )


def relevance(
    documents: DataFrame, id_column: str, words: str, query: str
) -> DataFrame:
    """Compute BM25 scores for the documents that share at least one stem with ``query``.

    Returns the id, ``relevance`` and ``matched_terms``, the number of query stems found.
    """
    stems = stem_query(documents.sparkSession, query)
    if not stems:
        raise ValueError("the query has only stop words")
    # Stemming changes at most a stem's last two letters, so prefilter by prefix to stem few words.
    prefixes = "|".join(stemmed[: max(1, len(stemmed) - 2)] for stemmed in stems)
    content_words = F.filter(words, lambda word: ~word.isin(sorted(STOP_WORDS)))
    corpus = materialise(
        documents.select(id_column, content_words.alias("content")).select(
            id_column,
            size("content").alias("length"),
            F.filter("content", lambda word: word.rlike(f"^(?:{prefixes})")).alias(
                "candidates"
            ),
        )
    )
    candidates = corpus.select(id_column, "length", explode("candidates").alias("word"))
    word_stems = materialise(
        candidates.select("word").distinct().withColumn("term", stem("word"))
    )
    matches = (
        candidates.join(word_stems.where(col("term").isin(stems)), "word")
        .groupBy(id_column, "length", "term")
        .agg(count("*").alias("hits"))
    )
    weighted = lookup_join(
        matches, materialise(document_frequencies(matches)), ["term"]
    )
    weighted = weighted.withColumn("weight", _bm25_weight(corpus))
    return weighted.groupBy(id_column).agg(
        # Sum as decimals so that identical documents tie exactly, regardless of summation order.
        F.sum(col("weight").cast("decimal(24,12)")).cast("double").alias("relevance"),
        count("*").cast("int").alias("matched_terms"),
    )


def _bm25_weight(corpus: DataFrame) -> Column:
    doc_freq = col("document_count")
    term_freq = col("hits")
    idf = log1p((overall(corpus, count("*")) - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = col("length") / overall(corpus, avg("length"))
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
    return idf * term_freq * (_BM25_K1 + 1) / (term_freq + length_norm)
