"""Lexicon for the 'abusive' quality rule: a built-in word list plus words learned from labels."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    when,
    xxhash64,
)

from martkit.functions.columns import with_pushdown_barrier
from martkit.llm.corpus import select_id_and_text
from martkit.plans.lineage import materialise

# English insults. A single match never rejects a document, since most also have benign uses.
ABUSIVE_WORDS = tuple(
    """asshole bastard bitch clown cretin despicable dimwit disgusting dumb dumbass fool fuck
    fucking garbage halfwit idiot idiotic imbecile jerk loser lowlife moron moronic pathetic scum
    scumbag shit stupid trash vermin worthless""".split()
)


def learn_abusive_words(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 20_000,
    min_contexts: int = 5,
    min_ratio: float = 20.0,
) -> list[str]:
    """Return words, in any language, that are overrepresented in documents labelled ``toxic``.

    Fits on at most ``max_documents`` labelled IDs, sampled by hash. A word must occur in at least
    ``min_contexts`` distinct contexts (previous and next word) in toxic documents, so duplicate
    texts count once. It must also be ``min_ratio`` times as frequent there as in non-toxic
    documents. Null labels and texts are ignored. The result is empty unless both classes occur.
    """
    sample = (
        labels.select("doc_id", col("toxic").cast("boolean"))
        .dropna()
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(max_documents)
    )
    words = regexp_extract_all(lower("text"), lit(r"\p{L}++"), 0)
    context_hash = xxhash64(get("words", col("at") - 1), get("words", col("at") + 1))
    totals = Observation()
    word_odds = materialise(
        select_id_and_text(documents)
        .join(broadcast(sample), "doc_id")
        .select("toxic", with_pushdown_barrier(words).alias("words"))
        .select("*", posexplode("words").alias("at", "word"))
        .groupBy("word")
        .agg(
            count_distinct(when(col("toxic"), context_hash)).alias("contexts"),
            count_if(~col("toxic")).alias("harmless"),
        )
        .observe(
            totals, F.sum("contexts").alias("toxic"), F.sum("harmless").alias("other")
        )
        .where(col("contexts") >= max(1, min_contexts))
        .select("word", (col("contexts") / (col("harmless") + 1)).alias("odds"))
    )
    if word_odds.isEmpty():
        return []
    abusive_words = word_odds.where(
        col("odds") * (totals.get["other"] / totals.get["toxic"]) >= min_ratio
    )
    return sorted(word for word, _ in abusive_words.collect())
