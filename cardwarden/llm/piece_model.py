"""Exact byte-pair encoding (BPE) for SentencePiece models, using backtracking.

A piece sequence is the encoding of its text if and only if every adjacent pair, re-encoded in
isolation, yields the same two pieces. The encoder therefore takes the longest piece compatible with
the previous one, falls back to shorter pieces, and backtracks when none is compatible. Only one
valid sequence reaches any position, so failed positions are never retried and encoding runs in
linear time.
"""

import math
import re
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

ID_TYPE = np.dtype("<u4")
SPACE_MARK = "\u2581"
CACHED_WORDS = 2**18
CACHED_PAIRS = 2**20

_PieceType = ModelProto.SentencePiece
_MAX_PIECE_CHARS = 64
_WORD = re.compile(" +[^ ]*")
_STRAY_BYTE = re.compile("[\udc80-\udcff]")


def _pack_ids(*ids: int) -> bytes:
    return b"".join(token_id.to_bytes(ID_TYPE.itemsize, "little") for token_id in ids)


class PieceModel:
    """A BPE model with byte fallback and no normalization other than a dummy prefix space.

    Ids are packed as `ID_TYPE`. Pieces are stored with literal spaces in place of `SPACE_MARK`.
    """

    def __init__(self, definition: bytes):
        model = ModelProto.FromString(definition)
        _validate_model(model)
        self._begin = _pack_ids(model.trainer_spec.bos_id)
        self._end = _pack_ids(model.trainer_spec.eos_id)
        self._ids: dict[str, bytes] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._kinds = np.array([entry.type for entry in model.pieces], np.uint8)
        self._surfaces = np.full(len(model.pieces), b"", object)
        for token_id, entry in enumerate(model.pieces):
            if entry.type == _PieceType.NORMAL:
                piece = entry.piece.replace(SPACE_MARK, " ")
                self._ids[piece], self._scores[piece] = _pack_ids(token_id), entry.score
                self._surfaces[token_id] = piece.encode()
            elif entry.type == _PieceType.BYTE:
                byte_value = int(entry.piece.strip("<>"), 16)
                self._byte_ids[byte_value], self._surfaces[token_id] = _pack_ids(
                    token_id
                ), bytes([byte_value])
            elif entry.type == _PieceType.UNKNOWN:
                self._surfaces[token_id] = model.trainer_spec.unk_surface.encode()
        self._alphabet = {piece for piece in self._ids if len(piece) == 1}
        self._automaton = self._build_automaton()
        self._shorter = {
            piece: self._automaton.get(piece[:-1], "") for piece in self._ids
        }
        self._verdicts: dict[str, dict[str, bool]] = {
            piece: {} for piece in ("", *self._ids)
        }
        self._verdict_count = 0
        self._cached_word = lru_cache(CACHED_WORDS)(self._encode_word)

    def encode(self, text: str) -> bytes:
        """Encode text as packed ids, including BOS and EOS. Pieces never cross word boundaries."""
        words = _WORD.findall(" " + text.replace(SPACE_MARK, " ")) if text else []
        return b"".join([self._begin, *map(self._cached_word, words), self._end])

    def decode(self, ids: np.ndarray) -> str:
        """Decode any id sequence. Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        piece_types = self._kinds[ids]
        is_control = piece_types == _PieceType.CONTROL
        segment_bounds = pairwise([-1, *np.flatnonzero(is_control).tolist(), len(ids)])
        text = "".join(
            self._text(ids[start + 1 : end]) for start, end in segment_bounds
        )
        return (
            text.removeprefix(" ")
            if _PieceType.NORMAL in piece_types[~is_control][:1]
            else text
        )

    def _text(self, ids: np.ndarray) -> str:
        raw = b"".join(self._surfaces[ids].tolist())
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _STRAY_BYTE.sub("\ufffd", raw.decode(errors="surrogateescape"))

    def _build_automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that maps every piece prefix to the longest piece it starts with."""
        automaton = ahocorasick.Automaton()
        for piece in sorted(self._ids, key=len):
            for length in range(1, len(piece)):
                if piece[:length] not in automaton:
                    automaton.add_word(
                        piece[:length], automaton.get(piece[: length - 1])
                    )
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    def _encode_word(self, word: str) -> bytes:
        if self._alphabet.issuperset(word):
            return b"".join([self._ids[piece] for piece in self._backtrack(word)])
        runs = (
            (in_vocab, "".join(run))
            for in_vocab, run in groupby(word, self._alphabet.__contains__)
        )
        return b"".join(
            (
                self._encode_word(run)
                if in_vocab
                else b"".join(map(self._byte_ids.get, run.encode()))
            )
            for in_vocab, run in runs
        )

    def _backtrack(self, text: str) -> list[str]:
        iter_matches = self._automaton.iter_long
        longest_prefix = self._shorter
        pair_cache = self._verdicts
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, position = [""], 0
        while position < len(text):
            _, piece = next(iter_matches(text[position : position + _MAX_PIECE_CHARS]))
            while True:
                end = position + len(piece)
                if not failed_bitset[end >> 3] >> (end & 7) & 1:
                    is_compatible = pair_cache[pieces[-1]].get(piece)
                    if (
                        is_compatible
                        or is_compatible is None
                        and self._judge_pair(pieces[-1], piece)
                    ):
                        break
                while not (piece := longest_prefix[piece]):
                    failed_bitset[position >> 3] |= 1 << (position & 7)
                    piece = pieces.pop()
                    position -= len(piece)
            pieces.append(piece)
            position = end
        return pieces[1:]

    def _judge_pair(self, left: str, right: str) -> bool:
        """Check whether `right` can follow `left` (empty at the start) and cache the result."""
        self._verdict_count += 1
        if self._verdict_count % CACHED_PAIRS == 0:
            for cached_results in self._verdicts.values():
                cached_results.clear()
        is_compatible = self._merge(left + right) == (
            [left, right] if left else [right]
        )
        self._verdicts[left][right] = is_compatible
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Apply reference BPE: repeatedly merge the highest-scoring pair, leftmost first on ties."""
        parts = list(text)
        while scores := [
            self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {entry.piece for entry in model.pieces if entry.type == _PieceType.NORMAL}
    piece_types = {entry.type for entry in model.pieces}
    requirements = {
        "merge-type pieces": trainer.model_type == TrainerSpec.BPE,
        "byte fallback": trainer.byte_fallback,
        "begin and end ids": min(trainer.bos_id, trainer.eos_id) >= 0,
        "no normalization": not normalizer.precompiled_charsmap,
        "all white space kept": not normalizer.remove_extra_whitespaces,
        "a first space": normalizer.add_dummy_prefix
        and not trainer.treat_whitespace_as_suffix,
        "only learned pieces": piece_types.isdisjoint(
            {_PieceType.USER_DEFINED, _PieceType.UNUSED}
        ),
        "pieces within words": not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        ),
        "short pieces": max(map(len, pieces), default=0) <= _MAX_PIECE_CHARS,
        "a piece for each of their characters": pieces.issuperset("".join(pieces)),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must have {', '.join(unmet)}")


@lru_cache(maxsize=1)
def load_piece_model(definition: bytes) -> PieceModel:
    """Load a `PieceModel` once per Python worker, so that tasks share the model and its caches."""
    return PieceModel(definition)
