"""Byte-level BPE using dynamic programming over text prefixes instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding just
the pair's bytes yields the same two tokens. Every prefix therefore has a unique last token. An Aho-Corasick automaton
finds the tokens that are suffixes of each prefix, and the one compatible with the preceding token is stored.
Backtracking through the stored tokens from the end of the text recovers the encoding.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from weathermart.llm.arrays import lengths_to_offsets
from weathermart.llm.tasks import with_computed_columns

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenization pattern. Tokens never cross piece boundaries.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE = regex.compile(PIECE_PATTERN)
_WORD_START = re.compile(r" (?=\S)")
_BEYOND_EUROPEAN_SCRIPTS = re.compile(r"[^\x00-\u052f\u2000-\u2064]")
_MAX_CACHE_SIZE = 1 << 19
_TOKEN_IDS = ("token_ids", pa.list_(pa.int32()))
_DECODED = ("decoded", pa.string())


def vocabulary_path(filename: str = DEFAULT_VOCABULARY) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column. Null or empty text yields an empty list.

    ``path`` is a byte-level BPE file from the tokenizers library, and the ids match that library's output. Special
    tokens that appear literally in the text map to their own ids; none are inserted.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        Encoder(Vocabulary(path or vocabulary_path()))
    )
    return with_computed_columns(
        docs,
        lambda batch: [_encode_all(broadcast.value, batch["text"])],
        pa.schema([_TOKEN_IDS]),
    )


def decode(df: DataFrame, path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column. A null list yields null.

    Special tokens are kept in the output, null or unknown ids are skipped, and invalid UTF-8 is replaced with
    U+FFFD.
    """
    broadcast = df.sparkSession.sparkContext.broadcast(
        pa.array(Vocabulary(path or vocabulary_path()).spellings)
    )
    return with_computed_columns(
        df,
        lambda batch: [_decode_all(broadcast.value, batch["token_ids"])],
        pa.schema([_DECODED]),
    )


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    vocabulary = Vocabulary(path or vocabulary_path())
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (Encoder(vocabulary), pa.array(vocabulary.spellings))
    )

    def encode_and_decode(batch: pa.RecordBatch) -> list[pa.Array]:
        encoder, token_bytes = broadcast.value
        ids = _encode_all(encoder, batch["text"])
        return [ids, _decode_all(token_bytes, ids)]

    return with_computed_columns(
        docs, encode_and_decode, pa.schema([_TOKEN_IDS, _DECODED])
    )


def _encode_all(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    packed = [encoder.encode(text or "") for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(ids) // 4 for ids in packed]))
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), "<i4"))


def _decode_all(token_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_bytes)))
    ).fill_null(b"")
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    ).to_pylist()
    return pa.array(
        [None if text is None else text.decode(errors="replace") for text in joined],
        pa.string(),
    )


class Vocabulary:
    """Token bytes by id, merges in priority order, and special tokens, loaded from a tokenizer file."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # The file stores printable Latin-1 bytes as is and remaps the rest to code points starting at 256.
        remapped_bytes = [
            byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
        ]
        to_latin = dict(enumerate(remapped_bytes, start=256))
        ids = model["vocab"]
        self.specials: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.spellings = [b""] * (max([*ids.values(), *self.specials.values()]) + 1)
        for token, token_id in {**ids, **self.specials}.items():
            is_special = token in self.specials
            self.spellings[token_id] = (
                token.encode()
                if is_special
                else token.translate(to_latin).encode("latin-1")
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [
            (ids[left], ids[right], ids[left + right]) for left, right in pairs
        ]
        self.single_bytes = [
            token_id for token, token_id in ids.items() if len(token) == 1
        ]


class _BoundedCache(dict):
    """Size-limited cache of function results. Evicts the newer half when full, as common keys tend to appear early."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= _MAX_CACHE_SIZE:
            for _ in range(_MAX_CACHE_SIZE // 2):
                self.popitem()
        if not isinstance(key, str) or len(key) <= 32:
            self[key] = value
        return value


class Encoder:
    """Byte-level BPE encoder. Its size depends only on the vocabulary, so it can be broadcast."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.size = len(vocabulary.spellings)
        self.lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self.specials = vocabulary.specials
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Exclude unreachable tokens, which BPE would never produce from their own bytes.
        self.ranks: dict[int, int] = {}
        self.origins: dict[int, tuple[int, int, int]] = dict.fromkeys(
            vocabulary.single_bytes, (-1, -1, -1)
        )
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            pair_key = left * self.size + right
            if (
                left in self.origins
                and right in self.origins
                and self._stays_apart(pair_key)
            ):
                self.origins.setdefault(merged, (rank, left, right))
            self.ranks.setdefault(pair_key, rank)
        self._build_automaton(
            {vocabulary.spellings[token]: token for token in self.origins}
        )
        self.compatible = _BoundedCache(self._stays_apart)
        self.words = _BoundedCache(self._encode_after_space)

    def encode(self, text: str) -> bytes:
        """Return the token ids of a text, packed as little-endian 32-bit integers."""
        packed = []
        for index, part in enumerate(self.special.split(text)):
            if index % 2:
                packed.append(struct.pack("<I", self.specials[part]))
            else:
                # A space before a word always starts a new piece, so words can be encoded independently and cached.
                first, *words = _WORD_START.split(part)
                packed.append(self._encode_pieces(first))
                packed.extend(map(self.words.__getitem__, words))
        return b"".join(packed)

    def _build_automaton(self, tokens: dict[bytes, int]) -> None:
        """Build one Aho-Corasick state per token prefix, with its suffix link and matching tokens, longest first."""
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.moves = {
            states[prefix[:-1]] << 8 | prefix[-1]: states[prefix]
            for prefix in prefixes[1:]
        }
        self.links, self.matches = [0], [()]
        for prefix in prefixes[1:]:
            link = next(
                states[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in states
            )
            self.links.append(link)
            self.matches.append(
                (tokens[prefix], *self.matches[link])
                if prefix in tokens
                else self.matches[link]
            )

    def _stays_apart(self, pair_key: int) -> bool:
        """Check pair compatibility: undo merges in reverse order and verify no cross-boundary merge takes priority."""
        left, right = divmod(pair_key, self.size)
        rank_limit = float("inf")
        while self.ranks.get(left * self.size + right, rank_limit) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self.origins[left],
                self.origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which here is the cross-boundary one.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _encode_after_space(self, word: str) -> bytes:
        return self._encode_pieces(" " + word)

    def _encode_pieces(self, text: str) -> bytes:
        transitions = self.moves
        suffix_links = self.links
        matches = self.matches
        lengths = self.lengths
        compatible = self.compatible
        vocab_size = self.size
        ids = []
        for piece in reversed(_pre_tokenize(text)):
            last_tokens, state, end = [0], 0, 0
            for byte in piece.encode():
                while (next_state := transitions.get(state << 8 | byte)) is None:
                    state = suffix_links[state]
                state, end = next_state, end + 1
                for token in matches[state]:
                    start = end - lengths[token]
                    if not start or compatible[last_tokens[start] * vocab_size + token]:
                        last_tokens.append(token)
                        break
            while end:
                ids.append(last_tokens[end])
                end -= lengths[last_tokens[end]]
        return struct.pack(f"<{len(ids)}I", *reversed(ids))


def _pre_tokenize(text: str) -> list[str]:
    """Split text into pieces.

    Non-European scripts use the tokenizers library's regex engine, as engines disagree on recent Unicode additions.
    """
    if _BEYOND_EUROPEAN_SCRIPTS.search(text):
        return [piece for piece, _ in _library_splitter().pre_tokenize_str(text)]
    return _PIECE.findall(text)


@cache
def _library_splitter() -> Split:
    return Split(Regex(PIECE_PATTERN), "isolated")
