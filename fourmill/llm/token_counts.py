"""Token counting with a pretrained vocabulary that does not need to be on the executors' disks."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from fourmill.shipping import register_module_by_value

register_module_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex used by GPT-2 style byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Tokenizers handle very long words and whitespace runs poorly, so long texts are encoded in
# chunks. Each chunk ends before a word where possible.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?=\Z| \S)|.{1,16384}", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``.tiktoken``, SentencePiece ``.model`` or tokenizers ``.json`` file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> "Vocabulary":
        """Read a vocabulary file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if file.suffix not in _LOADERS:
            raise ValueError(f"{file.name} must end in one of {', '.join(_LOADERS)}")
        return cls(file.suffix, file.read_bytes())

    def count(self, text: str) -> int:
        """Count the tokens in ``text``, treating special tokens as ordinary text."""
        return sum(len(self._encode(chunk)) for chunk in _CHUNK_PATTERN.findall(text))

    @cached_property
    def _encode(self) -> Callable[[str], list[int]]:
        return _LOADERS[self.suffix](self.content)

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.suffix, self.content)


def _load_ranks(content: bytes) -> Callable[[str], list[int]]:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_pieces(content: bytes) -> Callable[[str], list[int]]:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


def _load_json(content: bytes) -> Callable[[str], list[int]]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


# Each loader imports its own library, so only the one in use has to be installed.
_LOADERS = {".tiktoken": _load_ranks, ".model": _load_pieces, ".json": _load_json}
