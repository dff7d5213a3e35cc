"""Part-of-speech tagging from a lemma and its neighbours, using a linear model stored as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    transform,
)

from postlens.operators.annotation import DEFAULT_TAG
from postlens.operators.dictionary import Dictionary
from postlens.operators.grouping import aggregate_by, explode_non_null
from postlens.operators.joins import Lookup
from postlens.scratch import materialize

# Features extracted for each lemma, formatted as "<template name>=<value>", such as "before=the".
FEATURE_TEMPLATES = {
    "lemma": "lemma",
    "ending": "right(lemma, 3)",
    "before": "coalesce(get(lemmas, i - 1), '^')",
    "after": "coalesce(get(lemmas, i + 1), '$')",
}
BIAS = "bias"

_FEATURE_EXPRS = [
    f"concat('{name}=', {value})" for name, value in FEATURE_TEMPLATES.items()
]


def _explode_lemmas(
    posts: DataFrame, keep_cols: list[str], *field_exprs: str
) -> DataFrame:
    """Explode posts to one row per lemma. Field expressions may reference ``lemma`` and its index ``i``."""
    tokens = expr(f"transform(lemmas, (lemma, i) -> struct({', '.join(field_exprs)}))")
    return explode_non_null(posts, keep_cols, tokens, "token").select(
        *keep_cols, "token.*"
    )


class ContextTagger:
    """Linear POS tagger that predicts the tag with the highest total weight over a lemma's features.

    ``weights`` has the columns ``feature``, ``tag`` and ``weight``. Any linear model over the same
    features, such as an averaged perceptron, can be supplied in this schema.
    """

    def __init__(self, weights: DataFrame):
        self.weights = weights

    @classmethod
    def fit(cls, posts: DataFrame, tags_col: str) -> "ContextTagger":
        """Fit naive Bayes weights on ``lemmas`` and their tags, skipping lemmas whose tag is null.

        Witten-Bell smoothing gives unseen feature values more probability under tags with many
        distinct values, such as nouns, than under closed-class tags.
        """
        tokens = _explode_lemmas(
            posts,
            [],
            f"`{tags_col}`[i] AS tag",
            f"array({', '.join(_FEATURE_EXPRS)}) AS features",
        )
        labeled = tokens.filter("tag IS NOT NULL").selectExpr(
            "tag", "posexplode(features) AS (template, feature)"
        )
        counts = materialize(
            aggregate_by(labeled, ["template", "feature", "tag"], "count(*) AS n")
        )
        totals = aggregate_by(
            counts, ["template", "tag"], "sum(n) AS n_tag", "count(*) AS n_values"
        ).selectExpr("*", "sum(n_tag) OVER (PARTITION BY template) AS n_tokens")
        counts_with_totals = Lookup.computed(totals).join(counts, ["template", "tag"])
        feature_weights = counts_with_totals.selectExpr(
            "feature",
            "tag",
            "ln(1 + n / sum(n) OVER (PARTITION BY feature) * n_tokens / n_values) AS weight",
        )
        biases = aggregate_by(
            totals,
            ["tag"],
            "ln(max(n_tag)) + sum(ln(n_values / (n_tag + n_values))) AS weight",
        )
        return cls(feature_weights.unionByName(biases.withColumn("feature", lit(BIAS))))

    def tag(
        self, posts: DataFrame, key_col: str = "row_id", known_col: str | None = None
    ) -> DataFrame:
        """Return one row per post and lemma with ``key_col``, ``word_index``, ``lemma``, ``tag`` and ``confidence``.

        Lemmas already tagged in the array ``known_col`` are skipped. All features of a post are resolved in one lookup.
        """
        biases = dict(
            aggregate_by(
                self.weights, ["tag"], f"sum(IF(feature = '{BIAS}', weight, 0D))"
            ).collect()
        )
        tags = sorted(biases) or [DEFAULT_TAG]
        weights_by_tag = map_from_entries(collect_list(struct("tag", "weight"))).alias(
            "by_tag"
        )
        weight_vector = transform(
            lit(tags), lambda tag: coalesce(col("by_tag")[tag], lit(0.0))
        )
        weight_lookup = Dictionary(
            aggregate_by(self.weights, ["feature"], weights_by_tag),
            "feature",
            weight_vector,
        )

        features_sql = f"flatten(transform(lemmas, (lemma, i) -> array({', '.join(_FEATURE_EXPRS)})))"
        weighted = weight_lookup.look_up(
            posts.withColumn("_features", expr(features_sql)), "_features", "_weights"
        )
        weights_sql = f"slice(_weights, i * {len(FEATURE_TEMPLATES)} + 1, {len(FEATURE_TEMPLATES)}) AS weights"
        needs_tag_sql = (
            f"`{known_col}`[i] IS NULL AS wanted" if known_col else "true AS wanted"
        )
        tokens = _explode_lemmas(
            weighted,
            [key_col],
            "i AS word_index",
            "lemma AS lemma",
            weights_sql,
            needs_tag_sql,
        ).filter("wanted")
        weight_sum_sql = " + ".join(
            f"coalesce(weights[{template}][i], 0)"
            for template in range(len(FEATURE_TEMPLATES))
        )
        scored = tokens.withColumns(
            {"tags": lit(tags), "biases": lit([biases.get(tag, 0.0) for tag in tags])}
        )
        scored = scored.withColumn(
            "scores", expr(f"transform(biases, (bias, i) -> bias + {weight_sum_sql})")
        )
        return scored.selectExpr("*", "array_max(scores) AS best").selectExpr(
            key_col,
            "word_index",
            "lemma",
            "element_at(tags, int(array_position(scores, best))) AS tag",
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)) AS confidence",
        )
