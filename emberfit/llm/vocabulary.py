"""Array representation of the pieces and merge rules of a SentencePiece BPE model."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from emberfit.batches import flatten_binaries

DEFAULT_MODEL = "piece_bpe_32k.model"

# Sentinels returned by :meth:`Vocabulary.join` for pairs that do not merge: INTRA_PIECE for two
# characters that are adjacent within a longer piece, NO_MERGE otherwise.
INTRA_PIECE = -1
NO_MERGE = -2

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_NORMALIZATION_TEST_TEXT = " A  ﬁｂ\t"


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces indexed by id, with UTF-8 ``spellings`` and ``ranks`` (lowest is best)."""

    spellings: pa.BinaryArray
    ranks: np.ndarray
    byte_ids: np.ndarray
    characters: dict[str, int]
    pairs: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The model must be lossless: it must use byte fallback and must not normalize text.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = model.normalize(
            _NORMALIZATION_TEST_TEXT
        ) == f" {_NORMALIZATION_TEST_TEXT}".replace(" ", _SPACE_MARKER)
        if not preserves_text or not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so it loses text"
            )

        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            id_ for id_ in all_ids if not any(check(id_) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(id_).replace(_SPACE_MARKER, " "): id_
            for id_ in normal_ids
        }
        id_to_bytes = {id_: piece.encode() for piece, id_ in piece_to_id.items()}
        id_to_bytes |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
        id_to_bytes[model.unk_id()] = "�".encode()

        candidate_merges = {
            pair: INTRA_PIECE for piece in piece_to_id for pair in pairwise(piece)
        }
        for piece, id_ in piece_to_id.items():
            candidate_merges |= {
                (piece[:split], piece[split:]): id_ for split in range(1, len(piece))
            }
        merge_table = {
            piece_to_id[left] << 32 | piece_to_id[right]: id_
            for (left, right), id_ in candidate_merges.items()
            if left in piece_to_id and right in piece_to_id
        }
        scores = np.array([model.get_score(id_) for id_ in all_ids])
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(id_, b"") for id_ in all_ids], pa.binary()
            ),
            ranks=np.unique(-scores, return_inverse=True)[1].astype(np.int32),
            byte_ids=np.array(byte_ids, np.int32),
            characters={
                piece: id_ for piece, id_ in piece_to_id.items() if len(piece) == 1
            },
            pairs=np.array(list(merge_table), np.int64),
            joined=np.array([*merge_table.values(), NO_MERGE], np.int64),
        )

    @property
    def unknown(self) -> int:
        """The sentinel for an out-of-vocabulary character; not a valid piece id."""
        return len(self.spellings)

    def character_ids(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id of each code point, or :attr:`unknown`."""
        return self._by_code_point[code_points].astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``INTRA_PIECE`` or ``NO_MERGE``."""
        return self.joined[self._pair_index.get_indexer(left << 32 | right)]

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """A mapping from id pairs to merged piece ids, omitting pairs that do not merge."""
        pairs = zip(self.pairs.tolist(), self.joined.tolist())
        return {divmod(pair, 1 << 32): id_ for pair, id_ in pairs if id_ >= 0}

    def spell(self, token_ids: pa.Array | None) -> str | None:
        """Decode token ids to text. Return ``None`` for a null list or a null or invalid id."""
        if token_ids is None or token_ids.null_count:
            return None
        try:
            content, offsets = flatten_binaries(self.spellings.take(token_ids))
        except IndexError:
            return None
        return (
            content[: offsets[-1]].tobytes().decode(errors="replace").removeprefix(" ")
        )

    @cached_property
    def _by_code_point(self) -> np.ndarray:
        table = np.full(_NUM_CODE_POINTS, self.unknown, np.int32)
        table[list(map(ord, self.characters))] = list(self.characters.values())
        return table

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)
