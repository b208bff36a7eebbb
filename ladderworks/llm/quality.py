"""A rule-based text quality classifier, following RuleFit (Friedman and Popescu, 2008).

Shallow decision trees are trained on text statistics, and every decision path becomes a candidate rule. An
L1-regularized logistic regression weights the rules and prunes most of them. The remaining rules are compiled into one
column expression, so scoring is a single pass in the JVM and needs no model on the executors.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    length,
    regexp_replace,
    struct,
    trim,
    xxhash64,
)

from ladderworks.llm.frames import restore_columns, stash_columns, text_or_empty
from ladderworks.sources.scratch import checkpoint_rows, stage

# SQL feature expressions over chars, words, lines and marks (the text minus whitespace and lowercase/caseless letters).
STATISTICS = {
    "n_chars": "chars",
    "n_words": "size(words)",
    "n_lines": "size(lines)",
    "chars_per_word": "chars / size(words)",
    "words_per_line": "size(words) / size(lines)",
    "distinct_word_share": "size(array_distinct(words)) / size(words)",
    "stutter_share": "size(filter(words, (word, i) -> word = get(words, i - 1))) / size(words)",
    "distinct_line_share": "size(array_distinct(lines)) / size(lines)",
    "capital_share": r"regexp_count(marks, r'\p{Lu}') / greatest(chars, 1)",
    "digit_share": r"regexp_count(marks, r'\p{N}') / greatest(chars, 1)",
    "symbol_share": r"regexp_count(marks, r'[\p{S}#%&*@_/\\]') / greatest(chars, 1)",
    "stops_per_word": "regexp_count(marks, '[.]') / size(words)",
    "pauses_per_word": "regexp_count(marks, '[,;:]') / size(words)",
    "exclamations_per_word": "regexp_count(marks, '[!?]') / size(words)",
}

_TREE_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching ``rules`` (SQL predicates)."""

    intercept: float
    rules: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the ``STATISTICS`` columns."""
        terms = [
            f"{self.intercept!r}D",
            *(f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items()),
        ]
        return F.expr(f"1 / (1 + exp(-{_balanced_sum_sql(terms)}))")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 3,
    reg_param: float = 0.001,
) -> RuleEnsemble:
    """Train a rule ensemble on ``docs`` and their ``labels`` (``doc_id`` and ``quality``: 1 good, 0 bad).

    Training uses at most ``max_rows`` labelled rows, sampled by id hash. Each rule has at most ``max_depth``
    conditions, and a higher ``reg_param`` keeps fewer rules.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Duplicate rows count once, and
    conflicting labels are both used. Null text is treated as empty. If either class is missing, the model has no rules
    and predicts the smoothed positive rate for every text. Other columns are ignored.
    """
    examples = _sample_training_examples(docs, labels, max_rows)
    num_positive, num_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    rules = (
        _generate_candidate_rules(examples, num_trees, max_depth)
        if num_positive and num_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})

    # Disable standardization so that rules with low support are penalized the most.
    lasso = LogisticRegression(
        regParam=reg_param, elasticNetParam=1.0, standardization=False, tol=1e-3
    )
    model = lasso.fit(checkpoint_rows(_with_features(examples, rules)))
    rule_weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in rule_weights if weight}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``quality_score``: the probability, from 0 to 1, that the whole ``text`` is of good quality.

    Null text is scored as empty, and runtime is linear in text length. Each row is scored independently from ``text``
    alone, so identical texts get the same score, and duplicate rows, null ids and empty input need no special handling.
    Other columns are preserved; an existing ``quality_score`` is overwritten.
    """
    scored = _with_statistics(stash_columns(docs, "text")).withColumn(
        "quality_score", model.probability()
    )
    return restore_columns(scored, "quality_score")


def _with_statistics(df: DataFrame) -> DataFrame:
    text = text_or_empty()
    text_parts = struct(
        length(text).alias("chars"),
        F.split(trim(text), r"\s+").alias("words"),
        F.split(text, "\n").alias("lines"),
        regexp_replace(text, r"[\p{Ll}\s\p{Lo}\p{M}]+", "").alias("marks"),
    )
    stats_sql = ", ".join(
        f"double({expr}) AS {name}" for name, expr in STATISTICS.items()
    )
    return df.select("*", inline(array(text_parts))).selectExpr(
        "*", f"inline(array(struct({stats_sql})))"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the training sample's statistics and labels, in an order independent of input partitioning."""
    valid = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    order = [xxhash64("doc_id"), "doc_id", "label"]
    sampled_labels = valid.distinct().orderBy(*order).limit(max_rows)
    doc_stats = _with_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    examples = (
        doc_stats.select("doc_id", "label", *STATISTICS)
        .distinct()
        .orderBy(*order, *STATISTICS)
        .limit(max_rows)
    )
    return stage(examples.drop("doc_id")).coalesce(1)


def _with_features(examples: DataFrame, feature_exprs: list[str]) -> DataFrame:
    features = F.expr(
        f"array({', '.join(f'double({expr})' for expr in feature_exprs)})"
    )
    return examples.select("label", array_to_vector(features).alias("features"))


def _generate_candidate_rules(examples: DataFrame, trees: int, depth: int) -> list[str]:
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, featureSubsetStrategy="0.5", seed=1
    )
    model = forest.fit(_with_features(examples, list(STATISTICS)))
    return sorted(set(_parse_decision_paths(model.toDebugString)))


def _parse_decision_paths(debug_string: str) -> Iterator[str]:
    """Yield each node's decision path as a SQL predicate, keeping the tightest lower and upper bound per feature."""
    feature_names, path = list(STATISTICS), []
    for indent, feature_index, comparison, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        path = [split for split in path if split[0] < len(indent)]
        path.append(
            (
                len(indent),
                f"{feature_names[int(feature_index)]} {comparison}",
                float(threshold),
            )
        )
        bounds = {feature_op: bound for _, feature_op, bound in path}
        yield " AND ".join(
            f"{feature_op} {bound!r}D" for feature_op, bound in sorted(bounds.items())
        )


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build the SQL sum as a balanced tree, so expression depth stays logarithmic in the number of rules."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else f"({terms[0]})"
    )
