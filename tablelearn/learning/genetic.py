"""Feature selection using the simple genetic algorithm (Goldberg, 1989).

Each individual is a boolean feature mask. Its fitness is the accuracy of a nearest-centroid
classifier on the selected features, so one pass over the examples evaluates a whole generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tablelearn.operators.blocks import RowBlocks
from tablelearn.runtime.frames import create_local_df

_HISTORY_SCHEMA = (
    "generation int, min_fitness double, max_fitness double, mean_fitness double, "
    "sum_fitness double, crossovers bigint, mutations bigint, best_fitness double, "
    "best_generation int, best_mask array<boolean>"
)


@dataclass(frozen=True)
class GeneticParams:
    """Population size in pairs, generation count, and crossover and per-bit mutation rates."""

    pairs: int = 50
    generations: int = 100
    crossover_chance: float = 0.5
    mutation_chance: float = 0.1
    seed: int = 0


def search_features(
    examples: DataFrame, num_features: int, params: GeneticParams
) -> DataFrame:
    """Run the genetic search and return one row per generation.

    Each row holds fitness statistics, cumulative crossover and mutation counts, and the best mask
    so far. The result is empty unless both labels are present.
    """
    with RowBlocks(examples, "concat(features, array(label))") as blocks:
        totals = blocks.reduce(_sum_by_label)
        history = []
        if totals is not None and totals[:, -1].all():
            history = list(
                _evolve(blocks, totals[:, :-1] / totals[:, -1:], num_features, params)
            )
    return create_local_df(examples.sparkSession, history, _HISTORY_SCHEMA)


def breed_next_generation(
    masks: np.ndarray,
    fitness: np.ndarray,
    params: GeneticParams,
    rng: np.random.Generator,
) -> tuple[np.ndarray, int, int]:
    """Return the next generation with its crossover and mutation counts.

    Uses fitness-proportionate selection, single-point crossover and bit-flip mutation.
    """
    population_size, num_features = masks.shape
    selection_probs = fitness / fitness.sum() if fitness.any() else None
    parents = masks[
        rng.choice(population_size, size=(2, params.pairs), p=selection_probs)
    ]
    has_crossover = rng.random(params.pairs) < params.crossover_chance
    crossover_points = rng.integers(1, max(num_features, 2), size=params.pairs)
    swap_mask = has_crossover[:, None] & (
        np.arange(num_features) >= crossover_points[:, None]
    )
    children = np.where(swap_mask, parents[::-1], parents).reshape(
        population_size, num_features
    )
    mutation_mask = rng.random(children.shape) < params.mutation_chance
    return children ^ mutation_mask, int(has_crossover.sum()), int(mutation_mask.sum())


def _evolve(
    blocks: RowBlocks, means: np.ndarray, num_features: int, params: GeneticParams
) -> Iterator[tuple]:
    rng = np.random.default_rng(params.seed)
    masks = rng.random((2 * params.pairs, num_features)) < 0.5
    total_crossovers = total_mutations = 0
    best = (-1.0, 0, [])
    for generation in range(params.generations):
        fitness = (
            blocks.reduce(partial(_count_correct_by_mask, means, masks)) / blocks.rows
        )
        if fitness.max() > best[0]:
            best = (fitness.max(), generation, masks[fitness.argmax()].tolist())
        masks, num_crossovers, num_mutations = breed_next_generation(
            masks, fitness, params, rng
        )
        total_crossovers += num_crossovers
        total_mutations += num_mutations
        fitness_stats = fitness.min(), fitness.max(), fitness.mean(), fitness.sum()
        yield generation, *fitness_stats, total_crossovers, total_mutations, *best


def _sum_by_label(block: np.ndarray) -> np.ndarray:
    """Return the feature sums followed by the example count, for each of labels 0 and 1."""
    label_masks = np.array([block[:, -1] == 0, block[:, -1] == 1])
    return np.column_stack([label_masks @ block[:, :-1], label_masks.sum(axis=1)])


def _count_correct_by_mask(
    means: np.ndarray, masks: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Count the correctly classified examples for each mask. Ties predict label 0.

    The difference of the two squared distances is linear in the features, so a single matrix
    product evaluates all masks.
    """
    centred = block[:, :-1] - means.mean(axis=0)
    predicted_positive = (masks * (means[1] - means[0])) @ centred.T > 0
    return np.count_nonzero(predicted_positive == (block[:, -1] == 1), axis=1)
