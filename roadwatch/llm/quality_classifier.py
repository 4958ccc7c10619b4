"""A RuleFit-style text quality classifier built from a small set of weighted rules (Friedman and Popescu, 2008).

Shallow decision trees are trained on text statistics, and the path to each node becomes a candidate rule. Lasso
logistic regression selects a sparse subset. The selected rules compile to a single column expression, so the
model is easy to review and can be applied to stored statistics natively in Spark.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    exp,
    expr,
    lit,
    xxhash64,
)

from roadwatch.llm.tables import stored
from roadwatch.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_histogram,
    count_duplicate_lines,
    count_repeated_words,
)
from roadwatch.llm.texts import measure_texts

STATISTICS = (
    "word_count",
    "mean_word_length",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_word_share",
    "duplicate_line_share",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)

_SEED = 1
_BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    """A split predicate: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def sql(self, number_format: str = ".17e") -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:{number_format}}"

    def __str__(self) -> str:
        return self.sql(".4g")


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log-odds that a text is good as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the ``STATISTICS`` columns."""
        terms = [
            expr(_indicator_sql(rule)) * weight for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = sorted(self.weights, key=lambda rule: -abs(self.weights[rule]))
        lines = (
            f"{self.weights[rule]:+.3f} if {' and '.join(map(str, rule))}"
            for rule in rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns named in ``STATISTICS``. They are all 0 for a null or empty text."""
    return docs.withColumns(
        measure_texts(
            _compute_statistics,
            pa.struct([(name, pa.float64()) for name in STATISTICS]),
        )
    )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.003,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to ``max_examples`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` contains ``doc_id`` and a label of 1 (good) or 0. Rows with a null or any other label are ignored.
    Rows are deduplicated, and a document with conflicting labels counts once per class. If either class is
    missing, the model has no rules and always predicts the smoothed positive rate.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).where(col("label").isin(0, 1))
    sort_keys = xxhash64("doc_id"), "label"
    sample = (
        valid_labels.distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = with_statistics(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    ).drop("text")
    examples = stored(
        examples.distinct().orderBy(*sort_keys, *STATISTICS).limit(max_examples)
    ).coalesce(1)

    n_positive, n_negative = examples.agg(
        *(count_if(col("label") == value) for value in (1, 0))
    ).first()
    rules = (
        _generate_candidate_rules(examples, n_trees, max_depth)
        if n_positive and n_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
    rule_features = array_to_vector(
        expr(f"array({', '.join(map(_indicator_sql, rules))})")
    )
    regression = LogisticRegression(
        regParam=l1_penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    model = regression.fit(examples.select("label", rule_features.alias("features")))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7
) -> DataFrame:
    """Add the text statistics, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Scores depend only on the text column. Null and empty texts are scored like any other.
    """
    scored = with_statistics(docs).withColumn("score", model.probability())
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def parse_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Parse an MLlib tree model's ``toDebugString`` and yield one rule per non-root node."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            STATISTICS[int(feature)], comparison == ">", float(threshold)
        )
        # Keep the deepest condition for each statistic and direction, since it is the tightest bound.
        tightest_bounds = {
            (condition.statistic, condition.above): condition
            for condition in path.values()
        }
        yield tuple(sorted(tightest_bounds.values()))


def _generate_candidate_rules(
    examples: DataFrame, n_trees: int, max_depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=_SEED,
    )
    model = forest.fit(
        examples.select("label", array_to_vector(array(*STATISTICS)).alias("features"))
    )
    return sorted(set(parse_tree_rules(model.toDebugString)))


def _indicator_sql(rule: Rule) -> str:
    """Return a SQL expression that evaluates to 1 if the rule matches and 0 otherwise."""
    return f"double({' AND '.join(condition.sql() for condition in rule)})"


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced binary tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _compute_statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    histogram = character_histogram(text)
    frequencies = Counter(words)
    n_duplicate_lines, n_lines = count_duplicate_lines(text)
    inv_word_count = 1 / max(len(words), 1)
    return (
        len(words),
        sum(map(len, words)) * inv_word_count,
        len(words) / max(n_lines, 1),
        len(frequencies) * inv_word_count,
        max(frequencies.values(), default=0) * inv_word_count,
        sum(map(eq, words, words[1:])) * inv_word_count,
        count_repeated_words(words) * inv_word_count,
        n_duplicate_lines / max(n_lines, 1),
        *(histogram / max(histogram.sum(), 1)).tolist(),
    )
