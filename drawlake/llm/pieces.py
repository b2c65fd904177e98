"""SentencePiece encoding and decoding, using a Viterbi search that shares work across common word prefixes.

Each task splits a batch of texts at word boundary markers and sorts the distinct words, which is equivalent to
a depth-first traversal of their trie. Forward scores for the current branch are kept on a stack, so each trie
node is scored once, no matter how many words share it. Words from the task's earlier batches come from a cache.

A unigram model scores a path as the sum of its piece scores. A BPE model allows a transition between two pieces
only if applying its merges to just that pair yields the same two pieces. Each node has exactly one path of valid
transitions, which is the BPE encoding (Berglund and van der Merwe, 2023), so both model types produce the same
ids as SentencePiece.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column

from drawlake.llm.arrays import make_batch_udf, counts_to_offsets, to_struct_array

DEFAULT_MODEL = "piece_bpe_32k.model"

_WORD_BOUNDARY_MARKER = "▁"
_REMEMBERED_BYTES = 6 << 20
_REMEMBERED_STEPS = 1 << 19
_FORBIDDEN_SCORE = float("-inf")

# From the SentencePiece model format: protobuf field numbers, model types, and the unknown-character penalty.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0

# The matcher state and a (piece, length, score) tuple for each piece that ends at that state.
_Match = tuple[str, tuple[tuple[str, int, float], ...]]


@dataclass(frozen=True)
class PieceModel:
    """A serialized unigram or BPE model. It is shipped with the tasks, so executors do not need the model file."""

    serialized: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to `DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a SentencePiece model file, or set TOKENIZER_DIR")
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as piece ids, without control pieces. Empty text gives an empty array and null stays null."""
        return make_batch_udf(PieceCodec(self.serialized).encode, "array<int>")(text)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``round_trip``, which is true if the ids decode to the input text."""
        schema = "token_ids array<int>, round_trip boolean"
        return make_batch_udf(PieceCodec(self.serialized).encode_checked, schema)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. A null array stays null.

        Control pieces are dropped, null or out-of-vocabulary ids decode as the unknown piece, and invalid
        bytes decode as U+FFFD. A model with byte fallback and no normalisation round-trips text exactly,
        except that the word boundary marker U+2581 decodes as a space.
        """
        return make_batch_udf(PieceCodec(self.serialized).decode, "string")(ids)


class PieceCodec:
    """Batch encoder and decoder. Lookup tables are built lazily inside the task."""

    def __init__(self, serialized: bytes) -> None:
        self.serialized = serialized
        self.known_words = pa.array([], pa.string())
        self.known_paths = pa.array([], pa.list_(pa.int32()))
        trainer_spec = b"".join(
            value
            for field_number, value in _fields(serialized)
            if field_number == _TRAINER_SPEC
        )
        self.kind = dict(_fields(trainer_spec)).get(_MODEL_TYPE, _UNIGRAM)
        if self.kind not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported")

    @cached_property
    def model(self) -> sentencepiece.SentencePieceProcessor:
        """The SentencePiece processor, which provides the vocabulary and normaliser."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def search(self) -> "_TrieSearch":
        return _TrieSearch(self.model, self.kind == _BPE)

    @cached_property
    def surfaces(self) -> pa.Array:
        """The surface form of each piece as bytes, indexed by piece id."""

        def get_surface(piece_id: int) -> bytes:
            piece = self.model.id_to_piece(piece_id)
            if self.model.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            if self.model.is_control(piece_id) or self.model.is_unknown(piece_id):
                return self.model.decode([piece_id]).encode()
            return piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()

        return pa.array(map(get_surface, range(len(self.model))), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Normalisation replaces spaces with markers, so a space is a safe delimiter before each run of markers.
        delimited = [
            self.model.normalize(text or "")
            .replace(_WORD_BOUNDARY_MARKER, " " + _WORD_BOUNDARY_MARKER)
            .replace(_WORD_BOUNDARY_MARKER + " ", _WORD_BOUNDARY_MARKER)
            for text in texts.to_pylist()
        ]
        words = pc.split_pattern(pa.array(delimited, pa.string()), " ")
        dict_encoded = words.values.dictionary_encode()
        word_paths = self._paths(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            word_paths.offsets.take(words.offsets),
            word_paths.values,
            mask=texts.is_null(),
        )

    def _paths(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of distinct words. Cache misses are encoded, then cached if they fit the size limit."""
        # Build hash tables from the batch's words only; one over the whole cache would take several times its memory.
        in_batch = pc.is_in(self.known_words, words)
        hits = self.known_words.filter(in_batch)
        hit_paths = self.known_paths.filter(in_batch)
        misses = words.filter(pc.invert(pc.is_in(words, hits))).sort()
        miss_paths = self.search.best_paths(misses.to_numpy(zero_copy_only=False))
        if (
            sum(
                array.nbytes
                for array in (self.known_words, self.known_paths, misses, miss_paths)
            )
            <= _REMEMBERED_BYTES
        ):
            self.known_words = pa.concat_arrays([self.known_words, misses])
            self.known_paths = pa.concat_arrays([self.known_paths, miss_paths])
        return pa.concat_arrays([hit_paths, miss_paths]).take(
            pc.index_in(words, pa.concat_arrays([hits, misses]))
        )

    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(
            token_ids=ids, round_trip=pc.equal(self.decode(ids), texts).fill_null(True)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.model.unk_id(),
        )
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(flat_ids)), b""
        )
        adds_dummy_prefix = self.model.normalize("a").startswith(_WORD_BOUNDARY_MARKER)

        def decode_row(data: bytes, piece_ids: np.ndarray) -> str:
            first_id = next(
                (
                    int(piece_id)
                    for piece_id in piece_ids
                    if not self.model.is_control(int(piece_id))
                ),
                None,
            )
            has_dummy_prefix = (
                adds_dummy_prefix
                and first_id is not None
                and self.model.id_to_piece(first_id).startswith(_WORD_BOUNDARY_MARKER)
            )
            return data[has_dummy_prefix:].decode(errors="replace")

        texts = list(
            map(decode_row, joined.to_pylist(), np.split(flat_ids, offsets[1:-1]))
        )
        return pa.array(texts, pa.string(), mask=np.asarray(ids.is_null()))


class _MemoCache(dict):
    """Memoization cache for a single-argument function. Uses far less memory per entry than an LRU cache."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key: str):
        self[key] = value = self.function(key)
        return value


class _TrieSearch:
    """Viterbi search over the trie of the words in a batch."""

    def __init__(
        self, model: sentencepiece.SentencePieceProcessor, is_bpe: bool
    ) -> None:
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.ids = dict(zip(model.id_to_piece(piece_ids), piece_ids))
        self.scores = scores = dict(zip(self.ids, model.get_score(piece_ids)))
        if any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in self.ids
        ):
            raise ValueError("The model has pieces that span words")
        self.is_bpe = is_bpe
        self.unknown_id = model.unk_id()
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        prefixes = {
            piece[:end] for piece in self.ids for end in range(1, len(piece) + 1)
        }
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.may_follow = _MemoCache(
            lambda piece: _MemoCache(partial(_is_valid_bpe_pair, scores, piece))
        )
        endings = _MemoCache(
            lambda piece: (piece, len(piece), scores.get(piece, unknown_score))
        )
        matches = _MemoCache(partial(_compute_match, scores, prefixes, endings))
        self.advance = _MemoCache(partial(_advance_match, prefixes, matches))
        self.memos = (self.may_follow, endings, matches, self.advance)

    def best_paths(self, sorted_words: np.ndarray) -> pa.ListArray:
        """Return the piece ids on the best path for each word."""
        advance = self.advance
        may_follow = self.may_follow
        is_bpe = self.is_bpe
        if len(advance) + sum(map(len, may_follow.values())) > _REMEMBERED_STEPS:
            for cache in self.memos:
                cache.clear()
        # One entry per node on the current branch: (matcher state, forward score, last piece of the best path).
        branch, prev_word = [("", 0.0, "")], ""
        ids, offsets = [], [0]
        for word in sorted_words:
            common_prefix_len = 0
            for prev_char, curr_char in zip(prev_word, word):
                if prev_char != curr_char:
                    break
                common_prefix_len += 1
            del branch[common_prefix_len + 1 :]
            state, prev_word = branch[-1][0], word
            for char in word[common_prefix_len:]:
                state, endings = advance[state + char]
                best_score, best_piece = _FORBIDDEN_SCORE, char
                for piece, length, score in endings:
                    _, forward_score, prev_piece = branch[-length]
                    if forward_score + score > best_score and (
                        not is_bpe or may_follow[piece][prev_piece]
                    ):
                        best_score = forward_score + score
                        best_piece = piece
                        if is_bpe:
                            break
                branch.append((state, best_score, best_piece))
            ids += self._backtrack(branch)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )

    def _backtrack(self, branch: list[tuple[str, float, str]]) -> list[int]:
        """Return the best path's ids. Unknown characters use byte fallback if enabled, else one unknown id per run."""
        ids, depth = [], len(branch) - 1
        while depth:
            piece = branch[depth][2]
            depth -= len(piece)
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids[0] != self.unknown_id:
                ids += [self.byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]


def _advance_match(beginnings: set[str], matches: _MemoCache, seen: str) -> _Match:
    """Return the longest suffix of ``seen`` that is a piece prefix, and the pieces ending here, longest first.

    Earlier characters do not affect the match, so all transitions to the same suffix share one cached result.
    """
    while len(seen) > 1 and seen not in beginnings:
        seen = seen[1:]
    return matches[seen]


def _compute_match(
    scores: dict[str, float], beginnings: set[str], endings: _MemoCache, seen: str
) -> _Match:
    """Compute the result of `_advance_match` for a piece prefix or a single character."""
    suffixes = [seen[start:] for start in range(len(seen))]
    return seen if seen in beginnings else "", tuple(
        endings[suffix] for suffix in suffixes if suffix in scores or len(suffix) == 1
    )


def _is_valid_bpe_pair(scores: dict[str, float], piece: str, before: str) -> bool:
    """Check whether merging the characters of two pieces, highest score first, yields exactly those pieces."""
    symbols = list(before + piece)
    while merge_scores := [
        scores.get(left + right, _FORBIDDEN_SCORE)
        for left, right in zip(symbols, symbols[1:])
    ]:
        if (best_score := max(merge_scores)) == _FORBIDDEN_SCORE:
            break
        index = merge_scores.index(best_score)
        symbols[index] += symbols.pop(index + 1)
    return symbols == ([before, piece] if before else [piece])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message. The model type is not otherwise exposed."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[offset : offset + size]
            offset += size
