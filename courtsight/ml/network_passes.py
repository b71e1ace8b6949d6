"""Compute a multilayer perceptron's loss, gradient and validation score in one distributed pass.

Rows are cached as float32 matrices that tasks multiply without conversion. Sums are accumulated in
float64 in a fixed order. The weight layout matches MLlib's multilayer perceptron.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from courtsight.operators.summaries import KeyedSummaries, as_matrix, summarize
from courtsight.runtime import cached

# Small enough for a pack's activations to fit in the CPU cache.
_ROWS_PER_PACK = 1_024


class PassResult(NamedTuple):
    """The training `loss` and `gradient` at `weights`, and the `mse` on validation rows, if any."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    mse: float | None


@dataclass(frozen=True)
class NetworkPasses:
    """Evaluates a network over cached `packs` of rows.

    `layers` holds the layer sizes, and `values` the label value that each class represents.
    """

    packs: DataFrame
    partitions: int
    layers: Sequence[int]
    values: Sequence[float]
    block_rows: int

    def run(self, weights: np.ndarray) -> PassResult:
        """Evaluate the network with the given weights on all rows."""
        layers = self.layers
        values = np.array(self.values)
        block_rows = self.block_rows

        def evaluate_partition(batches: Iterator[pa.RecordBatch]) -> KeyedSummaries:
            network = MultilayerPerceptron(layers, weights)
            for batch in batches:
                for features, labels, is_validation in zip(*batch.columns):
                    features = np.frombuffer(features.as_buffer(), "f4").reshape(
                        -1, layers[0]
                    )
                    labels = np.frombuffer(labels.as_buffer())
                    if is_validation.as_py():
                        errors = values @ np.exp(network.forward(features)[1]) - labels
                        yield 1, np.array([len(labels), errors @ errors])
                    else:
                        row_weights = _shares(len(labels), block_rows)
                        yield 0, network.backward(
                            features, labels.astype(int), row_weights
                        )

        totals = summarize(self.packs, evaluate_partition, np.add, self.partitions)
        means = {key: total[1:] / total[0] for key, total in totals.items()}
        return PassResult(
            weights,
            means[0][0],
            means[0][1:],
            float(means[1][0]) if 1 in means else None,
        )

    def objective(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient at the given weights."""
        result = self.run(weights)
        return result.loss, result.gradient


@contextmanager
def network_passes(
    learning: DataFrame,
    layers: Sequence[int],
    values: Sequence[float],
    block_rows: int,
    validating: DataFrame | None = None,
) -> Iterator[NetworkPasses]:
    """Pack and cache rows of `features` and `label` for repeated passes.

    `label` is a class index in the training rows and a target value in the validation rows.
    """
    packs = _pack_rows(learning, block_rows).withColumn("validates", lit(False))
    if validating is not None:
        packs = packs.union(
            _pack_rows(validating, block_rows).withColumn("validates", lit(True))
        )
    with cached(packs):
        num_partitions = packs.rdd.getNumPartitions()
        yield NetworkPasses(
            packs, num_partitions, [*layers, len(values)], values, block_rows
        )


def _pack_rows(df: DataFrame, block_rows: int) -> DataFrame:
    """Serialise rows into packs of whole blocks. Only a partition's last pack may be shorter."""
    pack_size = block_rows * max(1, _ROWS_PER_PACK // block_rows)

    def pack(table: pa.Table) -> pa.RecordBatch:
        features = as_matrix(table["features"])
        labels = table["label"].to_numpy()
        return pa.record_batch(
            {"features": [features.tobytes()], "labels": [labels.tobytes()]}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*buffer.to_batches(), batch] if buffer else [batch]
            )
            while len(buffer) >= pack_size:
                yield pack(buffer[:pack_size])
                buffer = buffer[pack_size:]
        if buffer:
            yield pack(buffer)

    typed_df = df.select(
        col("features").cast("array<float>"), col("label").cast("double")
    )
    return typed_df.mapInArrow(pack_partition, "features binary, labels binary")


def _shares(size: int, block_rows: int) -> np.ndarray:
    """Return each row's weight, which is the reciprocal of its block's size."""
    row_weights = np.full(size, 1 / block_rows)
    if remainder := size % block_rows:
        row_weights[-remainder:] = 1 / remainder
    return row_weights


class MultilayerPerceptron:
    """A network with sigmoid hidden layers and a softmax output, computed in the dtype `kind`.

    Activation matrices have one column per input row.
    """

    def __init__(self, layers: Sequence[int], weights: np.ndarray, kind: str = "f4"):
        offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(layers)])
        parts = np.split(weights.astype(kind), offsets[:-1])
        # The last row of a layer's matrix holds its biases.
        self._matrices = [
            part.reshape(-1, n_out) for part, n_out in zip(parts, layers[1:])
        ]

    def forward(self, features: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the inputs to every layer and the class log-probabilities."""
        inputs, (*hidden, output_layer) = [features.T], self._matrices
        for matrix in hidden:
            activations = -matrix[:-1].T @ inputs[-1]
            activations -= matrix[-1][:, None]
            with np.errstate(over="ignore"):
                np.exp(activations, out=activations)
            activations += 1
            inputs.append(np.reciprocal(activations, out=activations))
        logits = output_layer[:-1].T @ inputs[-1] + output_layer[-1][:, None]
        logits -= logits.max(axis=0)
        return inputs, logits - np.log(np.exp(logits).sum(axis=0))

    def backward(
        self, features: np.ndarray, classes: np.ndarray, row_weights: np.ndarray
    ) -> np.ndarray:
        """Return the total row weight and the weighted loss and gradient sums as one vector."""
        (inputs, log_probs), rows = self.forward(features), np.arange(len(classes))
        errors, gradient = np.exp(log_probs), []
        errors[classes, rows] -= 1
        errors *= row_weights.astype(errors.dtype)
        for matrix, layer_input in zip(self._matrices[::-1], inputs[::-1]):
            gradient = [(layer_input @ errors.T).ravel(), errors.sum(axis=1), *gradient]
            if layer_input is not inputs[0]:
                errors = matrix[:-1] @ errors
                errors *= layer_input
                errors *= np.subtract(1, layer_input, out=layer_input)
        return np.concatenate(
            [[row_weights.sum(), -row_weights @ log_probs[classes, rows]], *gradient]
        )
