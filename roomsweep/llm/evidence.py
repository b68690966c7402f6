"""Feature selection for classifier chains, as a Spark aggregation over all features of the labelled examples.

There is no frequency cutoff, because a rare word found only in toxic texts is more informative than a common one.
Every feature is counted by category, fold and label in one pass. Each model in the chain, including those with a
held-out fold, gets the features whose likelihood ratio statistic (Dunning, 1993) meets the threshold on its training rows.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, log

from roomsweep.llm.chains import NO_FOLD, ChainTrainingConfig


def select_features(
    examples: DataFrame, num_categories: int, config: ChainTrainingConfig
) -> DataFrame:
    """Return each selected ``feature`` per ``category`` and held-out ``fold``, with the number of ``examples`` containing it.

    Each input row has a ``fold``, distinct ``features``, and ``labels`` of 0, 1 or NaN. The input is scanned twice.
    """
    folds = range(config.folds)
    count_columns = {
        cell: "n_{}_{}_{}".format(*cell)
        for cell in product(range(num_categories), folds, (0, 1))
    }
    indicator_exprs = [
        f"int(labels[{category}] = {label} AND fold = {fold})"
        for category, fold, label in count_columns
    ]
    indicators_df = examples.selectExpr("features", *indicator_exprs).toDF(
        "features", *count_columns.values()
    )
    sum_exprs = [
        expr(f"zeroifnull(sum({name})) AS {name}") for name in count_columns.values()
    ]
    totals = indicators_df.agg(*sum_exprs).first()

    def build_contingency_table(category: int, held_out_fold: int) -> str:
        negative_cols, positive_cols = (
            [
                count_columns[category, fold, label]
                for fold in folds
                if fold != held_out_fold
            ]
            for label in (0, 1)
        )
        return f"""named_struct(
            'category', {category}, 'fold', {held_out_fold},
            'hits', {' + '.join([*positive_cols, '0D'])}, 'positives', {sum(totals[name] for name in positive_cols)}D,
            'alarms', {' + '.join([*negative_cols, '0D'])}, 'negatives', {sum(totals[name] for name in negative_cols)}D)"""

    contingency_tables = ", ".join(
        build_contingency_table(*model_key)
        for model_key in product(range(num_categories), [NO_FOLD, *folds])
    )
    return (
        indicators_df.withColumn("feature", explode("features"))
        .groupBy("feature")
        .agg(F.count("*").alias("examples"), *sum_exprs)
        .selectExpr("feature", "examples", f"inline(array({contingency_tables}))")
        .filter("hits * negatives > alarms * positives")
        .filter(_likelihood_ratio() >= config.min_evidence)
        .select("feature", "category", "fold", "examples")
    )


def _likelihood_ratio() -> Column:
    """Compute the G-test statistic: twice the log-likelihood gain from fitting a separate feature rate per label."""

    def xlogx(count: Column) -> Column:
        return count * log(greatest(count, lit(1.0)))

    def log_likelihood(present: Column, total: Column) -> Column:
        return xlogx(present) + xlogx(total - present) - xlogx(total)

    true_positives, positives, false_positives, negatives = map(
        col, ("hits", "positives", "alarms", "negatives")
    )
    return 2 * (
        log_likelihood(true_positives, positives)
        + log_likelihood(false_positives, negatives)
        - log_likelihood(true_positives + false_positives, positives + negatives)
    )
