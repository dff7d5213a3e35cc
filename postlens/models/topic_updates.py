"""Incremental topic model updates without refitting.

Spark ML cannot warm-start a fit, and refitting reassigns topic IDs. Topics are therefore stored as a
table of ``subject``, ``term`` and ``uses`` (the term's expected count in each topic) and updated with
one step of online expectation-maximization per day of posts. Topic IDs stay stable, and new terms
are assigned to the topics of the posts they appear in.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, desc, explode, greatest, lit

from postlens.models.topic_mixes import fold_in
from postlens.models.topics import (
    N_TOPICS,
    TOP_TERMS,
    Corpus,
    TopicModel,
    build_corpora,
    topic_words,
)
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.operators.joins import Lookup
from postlens.operators.ranking import top_k
from postlens.runtime import parallel_map
from postlens.scratch import materialize, temporary_stages
from postlens.sources.published import Table
from postlens.sources.tables import empty_dataframe

# Daily decay applied to existing counts, giving a half-life of about two weeks.
DAILY_DECAY_FACTOR = 0.95
# Pseudocount added to every term in every topic, so that no term has zero probability.
TERM_PRIOR = 0.01
FOLD_IN_ITERATIONS = 10
# A fit occasionally merges two themes and updates cannot separate them, so keep the better of two fits.
RANDOM_STARTS = 2
DAYS_PER_STEP = 1
# A commit costs more than a step, so a backlog is committed after this many steps and at the end.
STEPS_PER_COMMIT = 14

TOPICS_SCHEMA = "subject string, term string, uses array<double>"

_SUM_TOPIC_COUNTS_SQL = (
    f"array({', '.join(f'sum(uses[{topic}])' for topic in range(N_TOPICS))})"
)
_UNIFORM_MIXTURE_SQL = f"array_repeat(1D / {N_TOPICS}, {N_TOPICS})"


class TopicTracker:
    """Maintains each subject's persisted ``topics`` and a daily ``history`` of their top words.

    History is written before the corresponding topics are committed, so an interrupted update is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str, seed: int = 42):
        self._spark = spark
        self._seed = seed
        self._topics = Table(spark, f"{root}/topics")
        self._history = Table(spark, f"{root}/history", ["day"])

    def update(
        self,
        posts: DataFrame,
        first_day: date | None = None,
        days_per_step: int = DAYS_PER_STEP,
    ) -> None:
        """Update the topics day by day from unprocessed posts (``row_id``, ``subject``, ``day``, ``unigrams``).

        Posts before ``first_day`` are attributed to that day, which gives the initial fit more training data.
        Likewise, late-arriving posts for an already processed day are attributed to the last processed day.
        Each day's topic assignments are inferred from the previous day's topics. A ``days_per_step`` above 1
        clears a backlog faster by inferring that many days from the topics as of the start of the step.
        """
        if self._topics.exists:
            first_day = date.fromisoformat(self._topics.notes["last_day"])
            posts = posts.filter(
                (col("day") > first_day)
                | (col("row_id") > self._topics.notes["last_row_id"])
            )
        posts = posts.withColumn("day", greatest("day", lit(first_day).cast("date")))
        posts = materialize(posts, partition_by=["day"]).filter(
            "array_size(unigrams) > 0"
        )
        day_rows = sorted(
            aggregate_by(
                posts,
                ["day"],
                "collect_set(subject) AS subjects",
                "max(row_id) AS row_id",
            ).collect()
        )
        if day_rows:
            last_row_id = max(
                self._topics.notes.get("last_row_id", day_rows[0].row_id),
                *(row.row_id for row in day_rows),
            )
            for steps in batched(batched(day_rows, days_per_step), STEPS_PER_COMMIT):
                with temporary_stages():
                    self._take_in(posts, steps, last_row_id)

    def history(self) -> DataFrame:
        """Return the top ``words`` per subject and topic as of each ``day``."""
        if self._history.exists:
            return self._history.read()
        return empty_dataframe(
            self._spark, "subject string, day date, topic int, words array<string>"
        )

    def _take_in(
        self, posts: DataFrame, steps: Sequence[Sequence[Row]], last_row_id: int
    ) -> None:
        """Run the update steps in order, each on the previous step's topics, and commit them together."""
        metadata = self._topics.notes
        known_subjects = metadata.get("subjects", [])
        last_day = date.fromisoformat(metadata.get("last_day", str(steps[0][0].day)))
        topics = Lookup.stored(
            self._topics.read()
            if known_subjects
            else empty_dataframe(self._spark, TOPICS_SCHEMA)
        )
        snapshots = []
        for day_rows in steps:
            new_subjects = sorted(
                {subject for row in day_rows for subject in row.subjects}
                - set(known_subjects)
            )
            updated = self._step(
                topics, last_day, posts, [row.day for row in day_rows], new_subjects
            )
            known_subjects = known_subjects + new_subjects
            last_day = day_rows[-1].day
            topics = replace(
                updated, table=updated.table.filter(col("day") == last_day).drop("day")
            )
            snapshots.append(updated.table)
        processed_days = [str(row.day) for day_rows in steps for row in day_rows]
        self._history.replace(
            _get_top_words(reduce(DataFrame.union, snapshots)), processed_days
        )
        self._topics.replace(
            topics.table,
            last_day=str(last_day),
            last_row_id=last_row_id,
            subjects=known_subjects,
        )

    def _step(
        self,
        topics: Lookup,
        last_day: date,
        posts: DataFrame,
        days: Sequence[date],
        new_subjects: list[str],
    ) -> Lookup:
        """Return the topics as of each of ``days``, starting from the topics as of ``last_day``."""
        posts = posts.filter(col("day").between(days[0], days[-1]))
        previous_counts = topics.table.withColumn("day", lit(last_day))
        if new_subjects:
            # The initial fit is only used to infer topic assignments, so out-of-vocabulary terms are counted too.
            initial_topics = self._first_topics(
                posts.filter(col("subject").isin(new_subjects))
            )
            topics = Lookup.computed(
                reduce(DataFrame.unionByName, initial_topics, topics.table)
            )
        return Lookup.computed(
            _accumulate_decayed_counts(
                previous_counts.unionByName(compute_expected_counts(topics, posts)),
                days,
            )
        )

    def _first_topics(self, posts: DataFrame) -> list[DataFrame]:
        def fit_subject(corpus: Corpus) -> DataFrame:
            models = [
                TopicModel.fit(corpus, seed=self._seed + restart)
                for restart in range(RANDOM_STARTS)
            ]
            terms = max(
                models, key=lambda model: model.log_likelihood(corpus)
            ).top_terms(corpus.vocabulary_size)
            counts = terms.selectExpr(
                "term", "topic", f"weight * {corpus.n_tokens} / {N_TOPICS} AS uses"
            )
            count_vectors = aggregate_by(
                counts,
                ["term"],
                "sort_array(collect_list(struct(topic, uses))).uses AS uses",
            )
            return count_vectors.select(
                lit(corpus.name).alias("subject"), "term", "uses"
            )

        return parallel_map(
            self._spark, fit_subject, build_corpora(posts, "unigrams", by="subject")
        )


def compute_expected_counts(topics: Lookup, posts: DataFrame) -> DataFrame:
    """Return the posts' ``unigrams`` as ``subject``, ``day``, ``term`` and ``uses``, the expected count per topic."""
    # Safe to broadcast: one row per subject, and subjects are few enough to be listed in every commit.
    totals = broadcast(
        aggregate_by(topics.table, ["subject"], f"{_SUM_TOPIC_COUNTS_SQL} AS totals")
    )
    likelihood_sql = (
        f"zip_with(uses, totals, (n, total) -> (n + {TERM_PRIOR}D) / (total + 1))"
    )
    terms = explode_non_null(posts, ["row_id", "subject", "day"], "unigrams", "term")
    documents = aggregate_by(
        topics.join(terms, ["subject", "term"], "left").join(totals, "subject"),
        ["row_id", "subject", "day"],
        f"sort_array(collect_list(struct(term, coalesce({likelihood_sql}, {_UNIFORM_MIXTURE_SQL}) AS likelihood))) AS entries",
    )
    flattened = documents.selectExpr(
        "subject",
        "day",
        "entries.term AS terms",
        "flatten(entries.likelihood) likelihoods",
    )
    return flattened.mapInArrow(
        lambda batches: (
            fold_in(batch, N_TOPICS, FOLD_IN_ITERATIONS) for batch in batches
        ),
        "subject string, day date, term string, uses array<double>",
    )


def _accumulate_decayed_counts(counts: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return cumulative topic counts as of each of ``days``, exponentially decayed by age."""
    counts_as_of = counts.withColumn("as_of", explode(lit(list(days)))).filter(
        "as_of >= day"
    )
    decay_sql = f"transform(uses, n -> n * pow({DAILY_DECAY_FACTOR}, datediff(as_of, day))) AS uses"
    decayed = counts_as_of.selectExpr("subject", "as_of AS day", "term", decay_sql)
    return aggregate_by(
        decayed, ["subject", "day", "term"], f"{_SUM_TOPIC_COUNTS_SQL} AS uses"
    )


def _get_top_words(topics: DataFrame) -> DataFrame:
    counts = topics.selectExpr(
        "subject", "day", "term", "posexplode(uses) AS (topic, n_uses)"
    )
    top_terms = top_k(
        counts,
        ["subject", "day", "topic"],
        [desc("n_uses"), "term"],
        TOP_TERMS,
        "term_rank",
    )
    return topic_words(top_terms, ["subject", "day"])
