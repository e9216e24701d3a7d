"""Byte-level BPE vocabularies, read from ``tokenizers`` JSON files or ``tiktoken`` rank files."""

import base64
import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization regex: contractions, then runs of letters, digits or other symbols
# with an optional leading space, then whitespace. The possessive quantifiers and 64-character
# whitespace chunks don't change the matches, but avoid a regex stack overflow on very long runs.
PIECE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{64}(?=\s\s))*\s+(?!\S)|\s"
)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id. Lower ids have higher merge priority."""

    version: str
    tokens: tuple[bytes, ...]
    special_ids: tuple[int, ...] = ()

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, mapping special-token strings to their special ids."""
        return self._merger.encode_to_numpy(text, allowed_special="all").view(np.int32)

    def decode(self, ids: np.ndarray | pa.Array) -> str:
        """Decode in-vocabulary token ids to text, replacing invalid UTF-8 with U+FFFD."""
        _, offsets, content = self._token_array.take(ids).buffers()
        return str(
            content[: np.frombuffer(offsets, np.int32)[len(ids)]], "utf-8", "replace"
        )

    def starts_character(self, token_id: int) -> bool:
        return self.tokens[token_id][0] & 0xC0 != 0x80

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.version, self.tokens, self.special_ids)

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special = {self.tokens[i].decode(): i for i in self.special_ids}
        ranks = {
            token: i for i, token in enumerate(self.tokens) if i not in self.special_ids
        }
        return tiktoken.Encoding(
            self.version,
            pat_str=PIECE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a local file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The version combines the file stem and a content hash. Raises ``ValueError`` for any tokenizer
    other than plain byte-level BPE.
    """
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    readers = {".json": _read_json, ".tiktoken": _read_ranks}
    if file.suffix not in readers:
        raise ValueError(f"not a .json or .tiktoken vocabulary: {file}")
    content = file.read_bytes()
    ordinary, special = readers[file.suffix](content)
    tokens = ordinary | special
    version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
    return Vocabulary(
        version, tuple(tokens[i] for i in range(len(tokens))), tuple(special)
    )


def _read_ranks(content: bytes) -> tuple[dict[int, bytes], dict[int, bytes]]:
    lines = map(bytes.split, content.splitlines())
    return {int(rank): base64.b64decode(token) for token, rank in lines}, {}


def _read_json(content: bytes) -> tuple[dict[int, bytes], dict[int, bytes]]:
    spec = json.loads(content)
    model = spec["model"]
    pre_tok = spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    is_supported = (
        (model["type"], pre_tok.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and (pre_tok["add_prefix_space"], pre_tok.get("use_regex", True))
        == (False, True)
        and not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("the tokens must be numbered in the order of their merges")

    # Printable Latin-1 bytes are stored as is; the rest map to code points starting at U+0100.
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    byte_decoder = dict(enumerate(non_printable, start=0x100))
    special = {token["id"]: token["content"].encode() for token in added}
    ordinary = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in model["vocab"].items()
        if i not in special
    }
    return ordinary, special
