"""Features for the block labeller: tag path, hashed bag of words and a few numeric statistics."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.arrays import split_words
from tillwatch.llm.pages.blocks import CONTENT_ROLES, PATH_TAGS, ROLES, Block

# Roles are the most reliable signal, so they are scaled up for the model to learn them first.
_ROLE_WEIGHT = 3
_DEPTH_BUCKETS = 4
_WORD_BUCKETS = 64
_NUM_MEASURES = 6

ROLE_COLUMNS = slice(0, len(ROLES))
WORD_COLUMNS = slice(-_WORD_BUCKETS, None)
FEATURE_DIM = (
    len(ROLES) + 2 * len(PATH_TAGS) + 2 * _DEPTH_BUCKETS + _NUM_MEASURES + _WORD_BUCKETS
)


def featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block, concatenated across pages."""
    blocks = list(itertools.chain.from_iterable(pages))
    if not blocks:
        return np.zeros((0, FEATURE_DIM), np.float32)
    context = np.concatenate([_context_features(page) for page in pages if page])
    return np.hstack(
        [_path_features(blocks), context, _words(blocks)], dtype=np.float32
    )


def labels_from_markup(page: Sequence[Block]) -> np.ndarray | None:
    """Derive main-text labels from semantic markup, or return None if no block qualifies.

    A block qualifies if it has the `article` role (falling back to `main` if none qualifies) and no
    boilerplate role. An `h1` qualifies even inside the article's own header.
    """
    for role in ("article", "main"):
        labels = np.array(
            [_has_content_role(block, role) for block in page], np.float32
        )
        if labels.any():
            return labels
    return None


def _has_content_role(block: Block, role: str) -> bool:
    allowed = CONTENT_ROLES | {"header"} if block.element.tag == "h1" else CONTENT_ROLES
    return role in block.element.roles and block.element.roles <= allowed


def _path_features(blocks: Sequence[Block]) -> np.ndarray:
    """Multi-hot encode the roles and tags on each block's path, and one-hot encode its own tag."""
    path_to_code: dict[tuple, int] = {}
    paths = (
        (block.element.roles, block.element.tags, block.element.tag) for block in blocks
    )
    codes = [path_to_code.setdefault(path, len(path_to_code)) for path in paths]
    rows = [
        [_ROLE_WEIGHT * (role in roles) for role in ROLES]
        + [tag in tags for tag in PATH_TAGS]
        + [tag == own_tag for tag in PATH_TAGS]
        for roles, tags, own_tag in path_to_code
    ]
    return np.array(rows)[codes]


def _context_features(page: Sequence[Block]) -> np.ndarray:
    """Encode each block's DOM distance (levels up, down) from the previous block, and its stats."""
    rows = [
        (
            block.element.depth,
            block.fork,
            len(block.text),
            block.link_share,
            block.text[-1] in ".!?",
            block.element.characters,
            (block.element.parent or block.element).characters,
            (block.element.parent or block.element).has_headline,
        )
        for block in page
    ]
    depth, fork, length, links, is_sentence, chars, parent_chars, near_h1 = np.array(
        rows, float
    ).T
    hops = np.stack([np.append(0, depth[:-1]) - fork, depth - fork], axis=1)
    char_ratios = chars / length.sum(), parent_chars / length.sum()
    stats = np.stack(
        [np.log(length) / 3 - 1, links, is_sentence, near_h1, *char_ratios], axis=1
    )
    return np.hstack(
        [(hops[:, :, None] > np.arange(_DEPTH_BUCKETS)).reshape(len(page), -1), stats]
    )


def _words(blocks: Sequence[Block]) -> np.ndarray:
    """Return each block's hashed term frequencies, normalized by its word count."""
    texts = pa.array([block.text for block in blocks], pa.large_string())
    words = split_words(pc.ascii_lower(texts))
    indices = words.owners * _WORD_BUCKETS + (words.hashes() % _WORD_BUCKETS).astype(
        np.int64
    )
    counts = np.bincount(indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    return counts / np.diff(words.bounds)[:, None]
