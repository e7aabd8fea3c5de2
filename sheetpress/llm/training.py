"""Shared training utilities: fold assignment, sampling, an optimiser and parameter averaging."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.tasks import Batches

_N_HASH_BUCKETS = 2**52


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return F.expr(f"crc32(binary(string(doc_id))) % {n_folds:d} <=> {fold:d}")


def deterministic_rand(*keys: Column | str) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(_N_HASH_BUCKETS)) / _N_HASH_BUCKETS


def excerpt(text: Column, length: int, relative_offset: Column) -> Column:
    """Extract up to ``length`` characters or bytes at a ``relative_offset`` between 0 and 1."""
    n_positions = F.greatest(F.length(text) - length + 1, F.lit(0))
    return F.substring(text, (relative_offset * n_positions).cast("int") + 1, length)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each column of ``logits`` to probabilities, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weight arrays in place."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, weights: Sequence[np.ndarray]) -> None:
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        """Clip the gradients to a global norm of 1 and apply one update."""
        self._steps += 1
        norm = max(1.0, sum(float(np.vdot(grad, grad)) for grad in gradients) ** 0.5)
        lr *= (1 - self._SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - self._MEAN_DECAY**self._steps
        )
        for (param, exp_avg, exp_avg_sq), grad in zip(
            self._slots, gradients, strict=True
        ):
            # The epsilon keeps the moments of unused weights out of the slow subnormal range.
            grad = grad / norm + 1e-15
            exp_avg += (1 - self._MEAN_DECAY) * (grad - exp_avg)
            exp_avg_sq += (1 - self._SQUARE_DECAY) * (grad * grad - exp_avg_sq)
            param -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)


def train_and_average(
    df: DataFrame,
    initial_weights: np.ndarray,
    train_fn: Callable[[np.ndarray, Batches], int],
) -> np.ndarray:
    """Train a copy of ``initial_weights`` on each partition and return the weighted average.

    ``train_fn`` updates its copy in place and returns the example count used to weight it. Spark
    aggregates by position, so only the averaged vector is collected to the driver.
    """

    def train_partition(batches: Batches) -> Batches:
        weights = initial_weights.copy()
        if n_examples := train_fn(weights, batches):
            positions = np.arange(len(weights), dtype=np.int32)
            columns = [
                positions,
                weights.astype(np.float32),
                np.full(len(weights), n_examples),
            ]
            yield pa.record_batch(columns, ["position", "weight", "n"])

    means = (
        df.mapInArrow(train_partition, "position int, weight float, n bigint")
        .groupBy("position")
        .agg(F.expr("sum(double(weight) * n) / sum(n) AS weight"))
        .toArrow()
    )
    averaged_weights = initial_weights.copy()
    averaged_weights[means["position"].to_numpy()] = means["weight"].to_numpy()
    return averaged_weights
