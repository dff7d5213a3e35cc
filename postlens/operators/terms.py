"""Rankings of the top words, phrases and hashtags in each feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, array_join, desc, expr

from postlens.feeds import FEED
from postlens.functions.labels import polarity
from postlens.functions.posts import to_day, to_week_start
from postlens.functions.tokens import NGRAM_SEPARATOR, hashtags
from postlens.operators.annotation import mask_stopwords
from postlens.operators.dictionary import Dictionary
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.operators.ranking import top_k
from postlens.operators.vocabulary import count_terms


def top_sentiment_drivers(posts: DataFrame, k: int = 20) -> DataFrame:
    """Return each feed's top ``k`` words by absolute score contribution, given posts with lexicon ``hits``."""
    word_stats = aggregate_by(
        explode_non_null(posts, FEED, "hits", "hit").select(*FEED, "hit.*"),
        [*FEED, "word"],
        "count(*) AS n_hits",
        "count_if(negated) AS n_negated",
        "sum(contribution) AS contribution",
    )
    ranked = top_k(
        word_stats, FEED, [F.abs("contribution").desc(), "word"], k, "word_rank"
    )
    return ranked.select(
        *FEED, "word_rank", "word", "n_hits", "n_negated", "contribution"
    )


def top_hashtags(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return each feed's ``k`` most used hashtags per week, with the net sentiment of their posts."""
    keys = [*FEED, "week"]
    tagged = scored.filter("contains(full_text, '#')").withColumns(
        {"week": to_week_start(), "polarity": polarity()}
    )
    exploded = explode_non_null(
        tagged, [*keys, "polarity"], hashtags("full_text"), "hashtag"
    )
    counts = aggregate_by(
        exploded,
        [*keys, "hashtag"],
        "count(*) AS n_posts",
        "avg(polarity) AS net_sentiment",
    )
    ranked = top_k(counts, keys, [desc("n_posts"), "hashtag"], k, "tag_rank")
    return ranked.select(*keys, "tag_rank", "hashtag", "n_posts", "net_sentiment")


def find_copy_paste_phrases(tokenized: DataFrame, k: int = 10) -> DataFrame:
    """Return each subject's top ``k`` ``words`` sequences by distinct author count, requiring at least two authors."""
    posts = tokenized.filter("author_id IS NOT NULL")
    # Use a generator so the optimizer does not tokenize every text again for the filter below.
    texts = explode_non_null(
        posts,
        ["subject", "author_id", "created_at"],
        array(array_join("words", " ")),
        "slogan",
    )
    phrase_stats = aggregate_by(
        texts.filter("slogan != ''"),
        ["subject", "slogan"],
        "count(DISTINCT author_id) AS n_authors",
        "count(*) AS n_posts",
        "min(created_at) AS first_at",
        "max(created_at) AS last_at",
    )
    ranked = top_k(
        phrase_stats.filter("n_authors > 1"),
        ["subject"],
        [desc("n_authors"), "slogan"],
        k,
        "slogan_rank",
    )
    return ranked.select("subject", "slogan_rank", *phrase_stats.columns[1:])


def _count_posts_per_term(
    annotated: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    post_terms = explode_non_null(annotated, keys, array_distinct("unigrams"), "term")
    return aggregate_by(post_terms, [*keys, "term"], f"count(*) AS {count_col}")


def trending_terms(annotated: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` unigrams per subject and day whose usage rose most relative to the previous seven days."""
    keys = ["subject", "day"]
    prior_week_window = "(PARTITION BY subject, term ORDER BY unix_date(day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    trend_scores = (
        _count_posts_per_term(annotated.withColumn("day", to_day()), keys, "n_day")
        .selectExpr("*", f"coalesce(sum(n_day) OVER {prior_week_window}, 0) AS n_week")
        .selectExpr("*", "7 * n_day / (n_week + 7) AS surge")
    )
    ranked = top_k(
        trend_scores, keys, [desc("surge"), desc("n_day"), "term"], k, "term_rank"
    )
    return ranked.select(*keys, "term_rank", "term", "n_day", "n_week", "surge")


def distinctive_terms(annotated: DataFrame, k: int = 15) -> DataFrame:
    """Return each feed's top ``k`` unigrams by lift over the other feeds in its channel."""
    counts = _count_posts_per_term(annotated, FEED, "n_own").selectExpr(
        "*", "sum(n_own) OVER (PARTITION BY channel, term) - n_own AS n_others"
    )
    ratios = counts.selectExpr("*", "(n_own + 1) / (n_others + 1) AS ratio")
    size_corrections = aggregate_by(
        annotated, FEED, "count(full_text) AS n"
    ).selectExpr(
        *FEED,
        "(sum(n) OVER (PARTITION BY channel) - n + 1) / (n + 1) AS size_correction",
    )
    ranked = top_k(ratios, FEED, [desc("ratio"), "term"], k, "term_rank").join(
        size_corrections, FEED
    )
    return ranked.selectExpr(
        *FEED,
        "term_rank",
        "term",
        "n_own",
        "n_others",
        "ratio * size_correction AS lift",
    )


def key_phrases(tagged: DataFrame, stop_words: Dictionary, k: int = 15) -> DataFrame:
    """Return each feed's top ``k`` adjective-noun and noun-noun bigrams, given posts with ``lemmas`` and ``pos``."""
    bigrams_sql = f"""
        array_compact(transform(content, (lemma, i) -> IF(
            pos[i] IN ('JJ', 'NN') AND get(pos, i + 1) = 'NN',
            concat(lemma, '{NGRAM_SEPARATOR}', get(content, i + 1)),
            NULL)))"""
    # Reference ``pos`` outside the lambda as well so the optimizer does not recompute it for every word.
    phrases = expr(f"IF(array_size(pos) > 1, {bigrams_sql}, NULL)").alias("phrases")
    masked = mask_stopwords(tagged, stop_words, "lemmas", "content")
    counts = count_terms(masked.select(*FEED, phrases), "phrases", FEED).toDF(
        *FEED, "phrase", "n_uses", "n_posts"
    )
    ranked = top_k(
        counts, FEED, [desc("n_posts"), desc("n_uses"), "phrase"], k, "phrase_rank"
    )
    return ranked.select(*FEED, "phrase_rank", "phrase", "n_posts", "n_uses")
