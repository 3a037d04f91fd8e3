"""Token ids of texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The marker between texts; its id follows those of the vocabulary's ranks.
END_OF_TEXT = "<|endoftext|>"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of a rank file, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(text: str | None, path: str, markers: bool = False) -> np.ndarray:
    """The ids of a whole text as unsigned 32-bit integers; null and empty texts have none.

    With ``markers`` the end-of-text marker in a text is the special token it names; by
    default it is ordinary text, so that no document can end another.
    """
    if not text:
        return np.zeros(0, np.uint32)
    encoder = encoding(path)
    try:
        return encoder.encode_to_numpy(
            text, allowed_special={END_OF_TEXT} if markers else set(), disallowed_special=()).astype(np.uint32, copy=False)
    except ValueError:  # a run of white space too long for the encoder's own splitter
        parts = text.split(END_OF_TEXT) if markers else [text]
        ids: list[int] = []
        for i, part in enumerate(parts):
            ids += [encoder.encode_single_token(END_OF_TEXT)] if i else []
            ids += [t for piece in regex.findall(PATTERN, part) for t in encoder._encode_single_piece(piece)]
        return np.array(ids, np.uint32)
