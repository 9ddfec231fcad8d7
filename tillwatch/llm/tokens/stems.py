"""Split words at CLIP-style tokenizer boundaries so that variants of a word reuse one encoding.

These tokenizers lowercase the text and encode each run of letters independently. The token ids of
"Boat's," are therefore those of its *stem* "boat", which can be passed directly to the model,
followed by those of its *suffix* "'s,".
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models

from tillwatch.llm.arrays import from_binary, to_binary

# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
_LETTER_RANGES = ("AZ", "az", "ÀÖ", "Øö", "øį", "ıſ", "ΑΡ", "Σώ", "Ѐҁ")
LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)
WORD_END = "</w>"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def supports_stem_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether encoding stem and suffix separately gives the same ids as the whole word."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    # Read the config from a copy without the vocabulary, which is large as Python objects.
    pipeline = Tokenizer(models.BPE())
    pipeline.normalizer, pipeline.pre_tokenizer = (
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    config = json.loads(pipeline.to_str())
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and getattr(tokenizer.model, "end_of_word_suffix", None) == WORD_END
        and all(
            token.content.startswith("<") and not token.single_word
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def split_stems(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words into lowercased leading `LETTERS` and an unchanged suffix. Either may be empty.

    Only an ASCII character is a safe boundary. If any other follows, the whole word is the suffix.
    """
    data, bounds = from_binary(words, "u1")
    starts, ends = bounds[:-1], bounds[1:]
    splits = ends - pc.binary_length(pc.utf8_ltrim(words, LETTERS)).to_numpy()
    splits = np.where(
        (splits == ends) | (np.append(data, np.uint8(0))[splits] < 0x80), splits, starts
    )
    parts = to_binary(data, np.append(np.column_stack([starts, splits]), len(data)))
    stems, suffixes = (
        parts.take(np.arange(offset, len(parts), 2)) for offset in (0, 1)
    )
    return pc.utf8_lower(stems.view(pa.string())), suffixes.view(pa.string())
