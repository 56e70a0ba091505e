"""Random search over random forest hyperparameters with cross-validation."""

from __future__ import annotations

import itertools
import random
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeloom.execution import map_concurrently, materialize
from hazeloom.models.forest import ForestSettings, fit_forest
from hazeloom.operators.sampling import SEED, draw

# Candidate values for each hyperparameter.
SEARCH_SPACE = {
    "trees": (100, 200),
    "max_depth": (10, 15, 20),
    "inputs_per_node": ("sqrt", "log2"),
    "min_leaf": (2, 4),
    "min_split": (5, 10),
}
FOLDS = 3


def sample_candidates(
    search_space: Mapping[str, Sequence] = SEARCH_SPACE,
    num_candidates: int = 5,
    seed: int = SEED,
) -> list[ForestSettings]:
    """Sample ``num_candidates`` distinct hyperparameter combinations from ``search_space``."""
    combinations = random.Random(seed).sample(
        list(itertools.product(*search_space.values())), num_candidates
    )
    return [
        ForestSettings(**dict(zip(search_space, values)), seed=seed)
        for values in combinations
    ]


def cross_validate(
    sample: DataFrame,
    feature_names: Sequence[str],
    candidates: Sequence[ForestSettings],
    num_folds: int = FOLDS,
) -> list[tuple[ForestSettings, float]]:
    """Return each candidate with its validation MSE averaged across folds, best first.

    ``sample`` has one row per reading, weighted by ``copies``, so all copies of a reading fall in the same fold.
    """
    folds_df = materialize(
        sample.withColumn("fold", F.floor(draw("reading_id", "fold") * num_folds))
    )
    weighted_mse = F.sum(
        F.col("copies") * (F.col("actual") - F.col("predicted")) ** 2
    ) / F.sum("copies")

    def evaluate_trial(trial: tuple[ForestSettings, int]) -> float:
        settings, fold = trial
        with fit_forest(
            folds_df.where(F.col("fold") != fold),
            feature_names,
            settings,
            copies="copies",
        ) as forest:
            return (
                forest.predict(folds_df.where(F.col("fold") == fold))
                .agg(weighted_mse)
                .first()[0]
            )

    # Three concurrent trials keep the executors busy without holding many forests in memory.
    trials = list(itertools.product(candidates, range(num_folds)))
    mse_by_trial = dict(
        zip(
            trials,
            map_concurrently(sample.sparkSession, evaluate_trial, trials, threads=3),
        )
    )
    scores = [
        (settings, fmean(mse_by_trial[settings, fold] for fold in range(num_folds)))
        for settings in candidates
    ]
    return sorted(scores, key=lambda score: score[1])
