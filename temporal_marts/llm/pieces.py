"""The pieces of a SentencePiece vocabulary file, and a trie that finds them in text."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np

SPACE = "▁"
LETTER_BITS = 21


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``bytes_from`` is the id of the piece for byte 0."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    plain: tuple[bool, ...]
    bytes_from: int


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.model`` file on Spark's driver; by default the public one in ``TOKENIZER_DIR``.

    Files of the unigram kind score pieces by log probability.  Files of the BPE
    kind only rank them; by Zipf's law the piece of rank r then scores
    ``-log(r + 1)``, which cuts ordinary text much as the merges would.  Other pieces than plain text ones, such as control marks, never match text.
    """
    from sentencepiece import SentencePieceProcessor

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    plain = tuple(not special(i) for i in ids)
    scores = tuple(map(model.get_score, ids))
    if all(score.is_integer() for score in scores):
        scores = tuple(-math.log(i + 1) for i in ids)
    return Vocabulary(
        tuple(map(model.id_to_piece, ids)),
        scores,
        plain,
        model.piece_to_id("<0x00>"),
    )


class PieceTrie:
    """The vocabulary's pieces as sorted steps, so that many places in a text are followed at once."""

    def __init__(self, pieces: dict[str, int]):
        nodes, ends = {"": 0}, {}
        steps: dict[int, int] = {}
        for piece, number in pieces.items():
            for i, letter in enumerate(piece):
                before, after = piece[:i], piece[: i + 1]
                if after not in nodes:
                    nodes[after] = len(nodes)
                    steps[(nodes[before] << LETTER_BITS) | ord(letter)] = nodes[after]
            ends[nodes[piece]] = number
        self.keys = np.array(sorted(steps), np.int64)
        self.after = np.array([steps[k] for k in self.keys.tolist()], np.int64)
        self.piece = np.full(len(nodes), -1, np.int32)
        self.piece[list(ends)] = list(ends.values())

    def edges(self, letters: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every piece found in ``letters`` that ends by the place's ``stops``."""
        at, node = np.arange(len(letters)), np.zeros(len(letters), np.int64)
        found = []
        length = 0
        while len(at):
            step = (node << LETTER_BITS) | letters[at + length]
            where = np.minimum(np.searchsorted(self.keys, step), len(self.keys) - 1)
            on = self.keys[where] == step
            at, node = at[on], self.after[where[on]]
            length += 1
            piece = self.piece[node]
            hit = piece >= 0
            found.append((at[hit], at[hit] + length, piece[hit]))
            on = at + length < stops[at]
            at, node = at[on], node[on]
        return tuple(map(np.concatenate, zip(*found))) if found else (at, at, at.astype(np.int32))
