"""Table row layout for the training state of models with a very large feature id space."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from emberfit.batches import flatten_binaries, to_binaries
from emberfit.models.model import SLOTS_COLUMN, row_column
from emberfit.models.network import INPUT_MATRICES, Network
from emberfit.training.descent import State
from emberfit.training.recipe import Recipe

# Row values are serialized as raw bytes, so the JVM copies them without per-element processing.
WEIGHT_ROW_SCHEMA = pa.schema({"feature_no": pa.int64(), "row": pa.binary()})

# Initializing weights takes over ten times their size in memory, so blocks are filled in chunks.
_VALUES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class BlockLayout:
    """The layout of a *block*: a subset of table rows as an array of shape (slots, rows, units).

    Shared tensors, which do not depend on feature ids, fill the leading rows. These have negative
    feature numbers and are sent to every shard. Each remaining row concatenates one id's rows of
    the input matrices.

    Attributes:
        shapes: The shape of each shared tensor.
        matrices: The width of each input matrix.
        blank: A template row with zero weights, of shape (slots, units).
        network: Initializes the weights of ids that have no row yet, using ``seed``.
    """

    shapes: dict[str, tuple[int, ...]]
    matrices: dict[str, int]
    blank: np.ndarray
    network: Network
    seed: int

    @classmethod
    def of(cls, state: State, recipe: Recipe) -> BlockLayout:
        """Build the layout from a state that contains every tensor except the input matrices."""
        bias_names = {name: name.replace("/w", "/b") for name in INPUT_MATRICES}
        matrix_widths = {
            name: state[bias].shape[1]
            for name, bias in bias_names.items()
            if bias in state
        }
        schedule = recipe.schedule
        template_row = schedule.optimizer.new_stack(
            np.zeros(sum(matrix_widths.values()))
        )
        shapes = {name: stack.shape[1:] for name, stack in state.items()}
        template_row = template_row.astype(schedule.precision)
        return cls(shapes, matrix_widths, template_row, recipe.network, schedule.seed)

    @property
    def shared_nos(self) -> np.ndarray:
        """The negative feature numbers of the rows that hold the shared tensors."""
        size = sum(map(math.prod, self.shapes.values()))
        return np.arange(-math.ceil(size / self.blank.shape[1]), 0)

    @property
    def columns(self) -> dict[str, int]:
        """The feature weight table columns that make up a row, mapped to their widths."""
        weight_columns = {
            row_column(name): width for name, width in self.matrices.items()
        }
        return weight_columns | {SLOTS_COLUMN: self.blank[1:].size}

    def without_slots(self) -> BlockLayout:
        """Return the weights-only layout, which covers the leading bytes of each row."""
        return replace(self, blank=self.blank[:1])

    def for_scoring(self) -> BlockLayout:
        """Return the weights-only layout in which unseen ids get zero weights."""
        return replace(
            self.without_slots(), network=replace(self.network, start="zeros")
        )

    def block(self, feature_ids: np.ndarray, rows: pa.Table) -> np.ndarray:
        """Build the block for sorted ``feature_ids``, initializing any missing from ``rows``."""
        block = np.repeat(self.blank[:, None], len(feature_ids), axis=1)
        is_new = feature_ids >= 0
        chunk_size = max(_VALUES_PER_CHUNK // self.blank.shape[1], 1)
        for offset in range(0, rows.num_rows, chunk_size):
            chunk = rows.slice(offset, chunk_size)
            indices = np.searchsorted(feature_ids, chunk["feature_no"].to_numpy())
            block[:, indices] = self.as_block(self.unpack(chunk))
            is_new[indices] = False
        new_indices = np.flatnonzero(is_new)
        for offset in range(0, len(new_indices), chunk_size):
            indices = new_indices[offset : offset + chunk_size]
            block[0, indices] = self._start_weights(feature_ids[indices])
        return block

    def as_block(self, values: np.ndarray) -> np.ndarray:
        """Reshape a 2-D array of flattened rows into a block; ``np.hstack`` is the inverse."""
        return values.reshape(-1, *self.blank.shape).swapaxes(0, 1)

    def views(self, block: np.ndarray) -> State:
        """Return the state as views into ``block``. Mutating them mutates the block."""
        flat = block.reshape(len(block), -1)
        state = {}
        offset = 0
        for name, shape in self.shapes.items():
            state[name] = flat[:, offset : offset + math.prod(shape)].reshape(
                len(block), *shape
            )
            offset += math.prod(shape)
        end_offsets = np.cumsum(list(self.matrices.values()))
        matrix_views = np.split(
            block[:, len(self.shared_nos) :], end_offsets[:-1], axis=2
        )
        return state | dict(zip(self.matrices, matrix_views))

    def pack(self, feature_ids: np.ndarray, values: np.ndarray) -> pa.Table:
        """Serialize a 2-D array into a table with one binary row per feature id."""
        values = values.astype(self.blank.dtype, copy=False)
        offsets = np.arange(len(values) + 1) * values.shape[1] * values.itemsize
        return pa.table(
            [feature_ids, to_binaries(values, offsets)], schema=WEIGHT_ROW_SCHEMA
        )

    def unpack(self, rows: pa.Table) -> np.ndarray:
        """Deserialize one or more table rows into a 2-D array."""
        data, offsets = flatten_binaries(rows["row"].combine_chunks())
        return (
            data[offsets[0] : offsets[-1]]
            .view(self.blank.dtype)
            .reshape(rows.num_rows, -1)
        )

    def _start_weights(self, feature_ids: np.ndarray) -> np.ndarray:
        init_rows = self.network.id_rows
        matrices = self.matrices.items()
        return np.hstack(
            [init_rows(name, feature_ids, units, self.seed) for name, units in matrices]
        )
