"""Array representation of a SentencePiece BPE model: its pieces and which pairs of them can be adjacent."""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceVocabulary:
    """A BPE vocabulary. `ids` lists the pieces that can match text; the step tables record each piece's merge steps."""

    surfaces: list[bytes]
    ids: np.ndarray
    byte_ids: np.ndarray
    opens_word: np.ndarray
    step_rank: np.ndarray
    step_first: np.ndarray
    step_last: np.ndarray
    merge_pairs: np.ndarray
    merge_ranks: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes the concatenated text of each pair as exactly those two pieces.

        Replays the merges of both sides in rank order, breaking ties to the left. A pair is rejected as soon as a
        merge across the boundary takes priority over the next merge on both sides.
        """
        max_steps = self.step_rank.shape[1]
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left, right = left * max_steps, right * max_steps
        while len(pending):
            pair_keys = self.step_last.take(left).astype(np.int64) * len(
                self.surfaces
            ) + self.step_first.take(right)
            merge_idx = np.searchsorted(self.merge_pairs, pair_keys)
            boundary_rank = np.where(
                self.merge_pairs[merge_idx] == pair_keys,
                self.merge_ranks[merge_idx],
                _NO_MERGE_RANK,
            )
            left_rank = self.step_rank.take(left)
            right_rank = self.step_rank.take(right)
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[pending[is_merged]] = False
            is_active = ~is_merged & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            advance_left = left_rank <= right_rank
            pending = pending[is_active]
            left = (left + advance_left)[is_active]
            right = (right + ~advance_left)[is_active]
        return is_compatible


def _trace_merge_steps(
    piece: str, piece_to_rank: dict[str, int]
) -> list[tuple[int, str, str]]:
    """Run BPE on a piece's text and return (next merge rank, first symbol, last symbol) for each step."""
    symbols, steps = list(piece), []
    while True:
        merges = [
            (piece_to_rank.get(left + right, _NO_MERGE_RANK), idx)
            for idx, (left, right) in enumerate(pairwise(symbols))
        ]
        best_rank, idx = min(merges, default=(_NO_MERGE_RANK, 0))
        steps.append((best_rank, symbols[0], symbols[-1]))
        if best_rank == _NO_MERGE_RANK:
            return steps
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]


def _validate_model(
    model: sentencepiece.SentencePieceProcessor, piece_to_id: dict[str, int]
) -> None:
    probe = "Ａ  ﬁ\tZ "
    requirements = {
        "byte fallback": model.is_byte(model.piece_to_id("<0x00>")),
        "merge ranks as scores": all(
            model.get_score(i).is_integer() for i in piece_to_id.values()
        ),
        "a leading space as its only normalisation": model.normalize(probe)
        == f" {probe}".replace(" ", SPACE_MARKER),
        "pieces that stay within a word": all(
            SPACE_MARKER not in piece.lstrip(SPACE_MARKER) for piece in piece_to_id
        ),
        "a piece for every character of its pieces": set("".join(piece_to_id))
        <= piece_to_id.keys(),
    }
    if missing := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The SentencePiece model must have {', '.join(missing)}")


def load_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load a BPE model with byte fallback. Defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
    if not model_path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model_path, or set TOKENIZER_DIR to a folder with {DEFAULT_MODEL}"
        )
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    vocab_size = model.get_piece_size()
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_to_id = {
        model.id_to_piece(i): i
        for i in range(vocab_size)
        if not any(check(i) for check in special_checks)
    }
    _validate_model(model, piece_to_id)

    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    surfaces = {
        i: piece.replace(SPACE_MARKER, " ").encode() for piece, i in piece_to_id.items()
    }
    is_word_start = np.array(
        [surfaces.get(i, b"").startswith(b" ") for i in range(vocab_size)]
    )
    surfaces |= {int(i): bytes([byte]) for byte, i in enumerate(byte_ids)}

    ranks = np.unique(
        [-model.get_score(i) for i in piece_to_id.values()], return_inverse=True
    )[1]
    piece_to_rank = dict(zip(piece_to_id, ranks.tolist(), strict=True))
    step_tables = np.zeros((vocab_size, max(map(len, piece_to_id)), 3), np.int32)
    reachable_ids = []
    merges = {vocab_size * vocab_size: _NO_MERGE_RANK}
    for piece, i in piece_to_id.items():
        steps = _trace_merge_steps(piece, piece_to_rank)
        step_tables[i, : len(steps)] = [
            (rank, piece_to_id[first], piece_to_id[last]) for rank, first, last in steps
        ]
        if steps[-1][1] == piece:
            reachable_ids.append(i)
        for split in range(1, len(piece)):
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id:
                merges[
                    piece_to_id[piece[:split]] * vocab_size + piece_to_id[piece[split:]]
                ] = piece_to_rank[piece]

    return PieceVocabulary(
        [
            surfaces[i] if i in surfaces else model.decode([i]).encode()
            for i in range(vocab_size)
        ],
        np.array(sorted(reachable_ids, key=surfaces.get), np.int32),
        byte_ids,
        is_word_start,
        *np.ascontiguousarray(step_tables.transpose(2, 0, 1)),
        *np.ascontiguousarray(np.array(sorted(merges.items())).T),
    )
