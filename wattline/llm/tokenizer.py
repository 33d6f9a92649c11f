"""Count tokens with a pretrained byte-level BPE vocabulary. Requires the ``tiktoken`` package on the executors."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenisation pattern that byte-level BPE vocabularies expect to be applied before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class BpeVocabulary:
    """The contents of a BPE rank file. Serialised with each task, so executors don't need a local copy."""

    rank_file: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text. It is expensive to build, so call this once per task."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        encoding = tiktoken.Encoding(
            "chat", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: len(encoding.encode_ordinary(text))


def load_vocabulary(path: str | None = None) -> BpeVocabulary:
    """Load a ``.tiktoken`` rank file. Defaults to ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a rank file, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}"
        )
    return BpeVocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)).read_bytes()
    )
