"""Audience metrics for the authors who post about each subject.

Every operator first aggregates an author's posts to one row per subject and day or week, so bot
accounts with millions of posts do not cause data skew. Posts without an author are excluded.
"""

from pyspark.sql import DataFrame

from postlens.functions.labels import label_counts, polarity
from postlens.functions.posts import to_day, to_week_start
from postlens.operators.grouping import aggregate_by
from postlens.scratch import materialize

AUTHOR_SUBJECT_KEY = ["author_id", "subject"]


def _filter_authored_posts(scored: DataFrame) -> DataFrame:
    return scored.filter("author_id IS NOT NULL AND full_text IS NOT NULL").withColumn(
        "day", to_day()
    )


def author_sentiment(scored: DataFrame) -> DataFrame:
    """Compute post counts, net sentiment, first and last label, and share of the author's posts per author and subject."""
    daily_counts = aggregate_by(
        _filter_authored_posts(scored),
        [*AUTHOR_SUBJECT_KEY, "day"],
        *label_counts(),
        "min(struct(created_at, row_id, label)) AS earliest",
        "max(struct(created_at, row_id, label)) AS latest",
    )
    return aggregate_by(
        daily_counts.repartition("author_id"),
        AUTHOR_SUBJECT_KEY,
        "sum(n_posts) AS n_posts",
        "sum(n_positive) AS n_positive",
        "sum(n_negative) AS n_negative",
        "count(*) AS n_days",
        "sum(n_positive - n_negative) / sum(n_posts) AS net_sentiment",
        "min(earliest).label AS first_label",
        "max(latest).label AS last_label",
    ).selectExpr(
        "*", "n_posts / sum(n_posts) OVER (PARTITION BY author_id) AS attention_share"
    )


def count_stance_transitions(scored: DataFrame) -> DataFrame:
    """Count authors per subject, day and stance transition. First-time authors have the previous stance ``new``."""
    stances = aggregate_by(
        _filter_authored_posts(scored).withColumn("polarity", polarity()),
        [*AUTHOR_SUBJECT_KEY, "day"],
        "CASE sign(sum(polarity)) WHEN 1 THEN 'for' WHEN -1 THEN 'against' ELSE 'even' END AS stance",
    ).selectExpr(
        "*",
        "lag(stance, 1, 'new') OVER (PARTITION BY author_id, subject ORDER BY day) AS previous_stance",
    )
    return aggregate_by(
        stances,
        ["subject", "day", "previous_stance", "stance"],
        "count(*) AS n_authors",
    )


def compare_subject_sentiment(scored: DataFrame) -> DataFrame:
    """Compare weekly sentiment for each pair of subjects among the authors who post about both.

    ``z_score`` is the sign test statistic. Pairs come from one row per author and week, with an entry per subject.
    """
    polarities = _filter_authored_posts(scored).withColumns(
        {"week": to_week_start(), "polarity": polarity()}
    )
    mean_polarity = aggregate_by(
        polarities, [*AUTHOR_SUBJECT_KEY, "week"], "sum(polarity) / count(*) AS tone"
    )
    author_weeks = aggregate_by(
        mean_polarity,
        ["author_id", "week"],
        "collect_list(struct(subject, tone)) AS tones",
    )
    subject_pairs = author_weeks.selectExpr(
        "week", "tones", "explode(tones) AS a"
    ).selectExpr(
        "week", "a", "explode(filter(tones, other -> other.subject > a.subject)) AS b"
    )
    return aggregate_by(
        subject_pairs.selectExpr(
            "*", "a.subject AS subject_a", "b.subject AS subject_b"
        ),
        ["week", "subject_a", "subject_b"],
        "count(*) AS n_authors",
        "count_if(a.tone > b.tone) AS n_for_a",
        "count_if(a.tone < b.tone) AS n_for_b",
        "count_if(a.tone = b.tone) AS n_even",
    ).selectExpr(
        "*",
        "(n_for_a - n_for_b) / n_authors AS lead_share",
        "try_divide(n_for_a - n_for_b, sqrt(n_for_a + n_for_b)) AS z_score",
    )


def compute_audience_overlap(posts: DataFrame) -> DataFrame:
    """Compute audience sizes, intersection size and Jaccard similarity for each pair of subjects.

    Authors are grouped by the set of subjects they post about, and only the distinct sets are exploded
    into pairs, so the pair count scales with the number of subjects rather than authors or posts.
    """
    authored_posts = posts.filter("author_id IS NOT NULL")
    authors = aggregate_by(
        authored_posts, ["author_id"], "sort_array(collect_set(subject)) AS subjects"
    )
    subject_sets = materialize(
        aggregate_by(authors, ["subjects"], "count(*) AS n_authors")
    )
    exploded = subject_sets.selectExpr("explode(subjects) AS subject", "n_authors")
    sizes = aggregate_by(exploded, ["subject"], "sum(n_authors) AS n_authors")
    # Add a zero-count row containing all subjects, so that pairs with no shared authors still appear.
    all_subjects = sizes.selectExpr(
        "sort_array(collect_list(subject)) AS subjects", "0L AS n_authors"
    )
    pairs = (
        subject_sets.unionByName(all_subjects)
        .selectExpr("*", "explode(subjects) AS subject_a")
        .selectExpr(
            "subject_a",
            "explode(filter(subjects, other -> other > subject_a)) AS subject_b",
            "n_authors",
        )
    )
    return (
        aggregate_by(pairs, ["subject_a", "subject_b"], "sum(n_authors) AS n_both")
        .join(sizes.toDF("subject_a", "n_a"), "subject_a")
        .join(sizes.toDF("subject_b", "n_b"), "subject_b")
        .selectExpr(
            "subject_a",
            "subject_b",
            "n_a",
            "n_b",
            "n_both",
            "n_both / (n_a + n_b - n_both) AS jaccard",
        )
    )


def compute_audience_retention(posts: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, with authors grouped by the week they first posted about a subject."""
    weekly_activity = (
        posts.filter("author_id IS NOT NULL")
        .select(*AUTHOR_SUBJECT_KEY, to_week_start().alias("week"))
        .distinct()
        .selectExpr(
            "*", "min(week) OVER (PARTITION BY author_id, subject) AS cohort_week"
        )
        .selectExpr(
            "subject",
            "cohort_week",
            "int(datediff(week, cohort_week) DIV 7) AS weeks_later",
        )
    )
    return (
        aggregate_by(weekly_activity, weekly_activity.columns, "count(*) AS n_active")
        .selectExpr(
            "*",
            "first(n_active) OVER (PARTITION BY subject, cohort_week ORDER BY weeks_later) AS cohort_size",
        )
        .selectExpr("*", "n_active / cohort_size AS retention")
    )
