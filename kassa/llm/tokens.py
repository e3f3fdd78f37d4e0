"""Byte-pair tokenizers loaded from vocabulary files, shared with the executors."""

from __future__ import annotations

import base64

import numpy as np

#: Ends a text in byte-level BPE vocabularies of this family; its id follows those of all other tokens.
END_OF_TEXT = "<|endoftext|>"

#: How byte-level BPE vocabularies of this family split text before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def read_vocabulary(path: str) -> tuple[str, str]:
    """Kind (``tiktoken`` or ``json``) and content of a vocabulary file on this machine."""
    with open(path, encoding="utf-8") as file:
        return ("tiktoken" if path.endswith(".tiktoken") else "json"), file.read()


def encoder(vocabulary: tuple[str, str]):
    """A function from text to its token ids (``uint32``); a special string in a text gets its own id."""
    kind, content = vocabulary
    if kind == "tiktoken":
        import tiktoken

        pairs = (line.split() for line in content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        return lambda text: np.asarray(encoding.encode_to_numpy(text, allowed_special="all"), np.uint32)

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
