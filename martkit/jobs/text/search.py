"""Full-text search over job posting titles and descriptions."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    flatten,
    lit,
    map_from_arrays,
    pmod,
    when,
)

from martkit.functions.columns import with_pushdown_barrier, named, all_not_null
from martkit.functions.stemming import stem
from martkit.functions.text import terms
from martkit.operators.ranking import top_n
from martkit.operators.search import (
    Search,
    build_postings,
    document_frequencies,
    relevance,
    stem_words,
    join_vocabulary,
)
from martkit.plans.lineage import materialise
from martkit.sources.tables import TableStore, Table
from martkit.sources.warehouse import read_table

INDEX_SHARDS = 8
# Stop words excluded from the stem index. They still occupy positions, so phrases cannot span them.
INDEX_STOP_WORDS = "a an and are as at be by for in is of on or the to with".split()

SAVED_SEARCHES = {
    "term": Search(all_of=["engineer"]),
    "all_of": Search(all_of=["data", "engineer"]),
    "any_of": Search(any_of=["analyst", "scientist"]),
    "phrase": Search(phrase=["machine", "learning"], none_of=["junior"]),
    "top_data": Search(all_of=["data"]),
}
# The saved search that returns only its top-scoring matches.
RANKED_SEARCH = "top_data"


def _tokenize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each job posting's title and full description, returning ``job_id``, ``words``."""
    job_postings = read_table(spark, data_dir, "job_postings_fact")
    text = concat_ws(" ", "job_title", "job_description")
    return job_postings.select(
        "job_id", with_pushdown_barrier(terms(text)).alias("words")
    )


def _shard_for_term(term: Column, shards: int) -> Column:
    return pmod(F.hash(term), lit(shards))


def _write_index(index: Table, postings: DataFrame, shards: int) -> DataFrame:
    """Write the index range-partitioned by term and job, so frequent terms do not skew a task."""
    sharded = postings.withColumn("shard", _shard_for_term(col("term"), shards))
    return index.overwrite(
        sharded.orderBy("shard", "term", "job_id"), shards=shards
    ).drop("shard")


def look_up_terms(index: Table, query_terms: Collection[str]) -> DataFrame:
    """Read the postings of ``query_terms``, using partition pruning and row group skipping."""
    shards = index.notes()["shards"]
    shard_filter = col("shard").isin(
        *(_shard_for_term(lit(term), shards) for term in query_terms)
    )
    return (
        index.read().where(shard_filter & col("term").isin(*query_terms)).drop("shard")
    )


def search_index_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shards: int = INDEX_SHARDS,
) -> DataFrame:
    """Build an inverted index that maps each term to the jobs and positions where it occurs."""
    postings = materialise(
        build_postings(_tokenize_postings(spark, data_dir), "job_id", "words")
    )
    index = TableStore(spark, out_dir).table("search_index", "shard")
    return _write_index(
        index, join_vocabulary(postings, document_frequencies(postings)), shards
    )


def build_stem_index(
    tokenized: DataFrame, index: Table, shards: int = INDEX_SHARDS
) -> None:
    """Build a positional inverted index keyed by stem, stemming each distinct word only once."""
    postings = build_postings(tokenized, "job_id", "words")
    postings = materialise(postings.where(~col("term").isin(*INDEX_STOP_WORDS)))
    stemmed = join_vocabulary(
        postings, document_frequencies(postings).withColumn("stem", stem("term"))
    )
    _write_index(
        index, stemmed.selectExpr("stem AS term", "job_id", "positions"), shards
    )


def search_stem_index(index: Table, searches: Mapping[str, Search]) -> DataFrame:
    """Run named searches in one index scan, returning ``search_name``, ``job_id`` and ``hits``."""
    stems = stem_words(
        index.spark, {word for search in searches.values() for word in search.words()}
    )
    # No indexed term is empty, so a stop word never matches, even if other words share its stem.
    stems |= {word: "" for word in stems if word.lower() in INDEX_STOP_WORDS}
    positions_by_term = {
        term: flatten(collect_list(when(col("term") == term, col("positions"))))
        for term in sorted(set(stems.values()))
    }
    hits = {
        name: search.translated(stems).hits(positions_by_term)
        for name, search in searches.items()
    }
    return (
        look_up_terms(index, positions_by_term)
        .groupBy("job_id")
        .agg(map_from_arrays(lit(list(hits)), array(*hits.values())).alias("found"))
        .select("job_id", explode("found").alias("search_name", "hits"))
        .where(all_not_null("hits"))
    )


def stemmed_index_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    phrase: Sequence[str] = (),
    none_of: Sequence[str] = (),
    reuse_index: bool = False,
    shards: int = INDEX_SHARDS,
) -> DataFrame:
    """Index job postings by stem, and query the index with terms, phrases and exclusions.

    Runs the saved searches if no terms are given. ``reuse_index`` queries the index written by an
    earlier run instead of reading and tokenizing the text again.
    """
    index = TableStore(spark, out_dir).table("stem_index", "shard")
    if not reuse_index:
        build_stem_index(_tokenize_postings(spark, data_dir), index, shards)
    user_search = Search(all_of, any_of, phrase, none_of)
    saved_searches = {
        name: search for name, search in SAVED_SEARCHES.items() if name != RANKED_SEARCH
    }
    return (
        search_stem_index(
            index, {"own": user_search} if user_search.words() else saved_searches
        )
        .join(read_table(spark, data_dir, "job_postings_fact"), "job_id")
        .select("search_name", "job_id", "job_title_short", "hits")
    )


def posting_search(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Run all ``SAVED_SEARCHES`` in a single pass over the text, scoring every match."""
    tokenized = _tokenize_postings(spark, data_dir)
    scores = {
        name: search.score(col("words")) for name, search in SAVED_SEARCHES.items()
    }
    matches = (
        materialise(tokenized.select("job_id", *named(scores)))
        .unpivot("job_id", list(scores), "search_name", "score")
        .where(all_not_null("score"))
        .select("search_name", "job_id", "score")
    )
    is_ranked = col("search_name") == RANKED_SEARCH
    top_matches = matches.where(is_ranked).orderBy(desc("score"), "job_id").limit(top)
    return matches.where(~is_ranked).unionByName(top_matches)


def stemmed_relevance_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = "engineers testing the data models",
    top: int = 10,
    offset: int = 0,
) -> DataFrame:
    """Return the job postings most relevant to ``query``, matching terms by their English stem."""
    job_postings = read_table(spark, data_dir, "job_postings_fact")
    scored = relevance(_tokenize_postings(spark, data_dir), "job_id", "words", query)
    return (
        top_n(scored, [desc("relevance"), "job_id"], top, offset)
        .join(job_postings, "job_id")
        .select("place", "job_id", "job_title", "relevance", "matched_terms")
    )
