"""SentencePiece normalization that tracks the source offset of every output byte."""

from typing import NamedTuple

import numpy as np

from tillworks.llm.words import SPACE, sizes_to_bounds, expand_groups, find_runs

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


class Aligned(NamedTuple):
    """Concatenated normalized texts, with the source offset of each byte in ``origins``.

    For each text, ``heads`` is the source offset after its leading spaces and ``ends`` is where consumed input ends.
    """

    data: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    heads: np.ndarray
    ends: np.ndarray

    def without(self, indices: np.ndarray) -> "Aligned":
        bounds = self.bounds - np.searchsorted(indices, self.bounds)
        return self._replace(
            data=np.delete(self.data, indices),
            bounds=bounds,
            origins=np.delete(self.origins, indices),
        )


class CharacterMap:
    """A model's precompiled character map: the trie size, a double-array trie, and null-terminated replacements.

    A character passes through unchanged if the map is empty or no rule matches.
    """

    def __init__(self, charsmap: bytes, squeeze_spaces: bool, leading_space: bool):
        trie_size = int.from_bytes(charsmap[:4], "little")
        nodes = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = nodes & 0x800000FF
        self._ends_rule = (nodes & 0x100) > 0
        self._children = (nodes >> 10) << ((nodes & 0x200) >> 6)
        self._values = nodes & 0x7FFFFFFF
        self._replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)
        self._squeeze_spaces = squeeze_spaces
        self._leading_space = leading_space

    def normalise(self, data: np.ndarray, bounds: np.ndarray) -> Aligned:
        """Apply the model's replacement rules and whitespace handling to the UTF-8 texts delimited by ``bounds``."""
        text = self.replace(data, bounds)
        if self._squeeze_spaces:
            text = _strip_ends(_replace_space_marks(_collapse_spaces(text)))
            non_empty = np.diff(text.bounds) > 0
        else:
            text = _replace_space_marks(text)
            non_empty = np.diff(bounds) > 0
        if not self._leading_space:
            return text
        starts = text.bounds[:-1][non_empty]
        origins = (text.heads if self._squeeze_spaces else bounds[:-1])[non_empty]
        return text._replace(
            data=np.insert(text.data, starts, SPACE),
            bounds=text.bounds + sizes_to_bounds(non_empty),
            origins=np.insert(text.origins, starts, origins),
        )

    def replace(self, data: np.ndarray, bounds: np.ndarray) -> Aligned:
        """Apply the replacement rules from left to right using longest-prefix matching."""
        starts = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        sizes = np.diff(starts, append=np.int32(len(data)))
        matched, lengths, values = self._longest_rules(data, bounds, starts)
        is_multichar = lengths > sizes[matched]
        sizes[matched] = (
            self._terminators[np.searchsorted(self._terminators, values)] - values
        )

        prev_end = 0
        for start, end in zip(
            matched[is_multichar],
            np.searchsorted(starts, (starts[matched] + lengths)[is_multichar]),
        ):
            if start >= prev_end:
                sizes[start + 1 : end], prev_end = 0, end

        # Copy every byte from the source first, then overwrite the matches with their replacements.
        origins = np.repeat(starts, sizes)
        targets = np.cumsum(sizes, dtype=np.int32) - sizes
        source_indices = (
            np.arange(len(origins), dtype=np.int32) + np.repeat(starts - targets, sizes)
            if len(matched)
            else None
        )
        replaced = (
            data.copy()
            if source_indices is None
            else data.take(source_indices, mode="clip")
        )
        match_indices, offsets = expand_groups(sizes[matched])
        replaced[targets[matched][match_indices] + offsets] = self._replacements[
            values[match_indices] + offsets
        ]

        non_space_starts = np.append(
            starts[(sizes != 1) | (np.append(replaced, np.uint8(0))[targets] != SPACE)],
            len(data),
        )
        content_starts = non_space_starts[
            np.searchsorted(non_space_starts, bounds[:-1])
        ]
        return Aligned(
            replaced,
            np.searchsorted(origins, bounds.astype(np.int32)),
            origins,
            content_starts,
            bounds[1:],
        )

    def _longest_rules(
        self, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each longest match's character index, byte length and replacement offset by vectorized trie search."""
        if not len(self._labels):
            return tuple(np.zeros((3, 0), np.int64))
        active, (lengths, values) = np.arange(len(starts)), np.zeros(
            (2, len(starts)), np.int64
        )
        text_ends = np.repeat(bounds[1:], np.diff(np.searchsorted(starts, bounds)))
        children = np.repeat(self._children[:1], len(active))
        depth = 0
        while len(active):
            labels = data[starts[active] + depth]
            nodes = children ^ labels
            is_match = self._labels[nodes] == labels
            active = active[is_match]
            nodes = nodes[is_match]
            depth = depth + 1
            children = nodes ^ self._children[nodes]
            is_terminal = self._ends_rule[nodes]
            lengths[active[is_terminal]], values[active[is_terminal]] = (
                depth,
                self._values[children[is_terminal]],
            )
            in_bounds = starts[active] + depth < text_ends[active]
            active = active[in_bounds]
            children = children[in_bounds]
        matched = np.flatnonzero(lengths)
        return matched, lengths[matched], values[matched]


def _collapse_spaces(text: Aligned) -> Aligned:
    """Remove leading spaces and collapse consecutive spaces into one."""
    is_space = text.data == SPACE
    drop_if_space = np.append(True, is_space)
    drop_if_space[text.bounds] = True
    return text.without(np.flatnonzero(is_space & drop_if_space[:-1]))


def _replace_space_marks(text: Aligned) -> Aligned:
    """Replace each three-byte whitespace marker with a space, since the model treats them as identical."""
    first, second, third = SPACE_MARK.encode()
    marks = np.flatnonzero(text.data == first)
    marks = marks[(text.data[marks + 1] == second) & (text.data[marks + 2] == third)]
    text.data[marks] = SPACE
    return text.without((marks[:, None] + [1, 2]).ravel()) if len(marks) else text


def _strip_ends(text: Aligned) -> Aligned:
    starts, ends = find_runs(text.data == SPACE, text.bounds)
    rows = np.searchsorted(text.bounds, starts, "right") - 1
    is_trailing = ends == text.bounds[rows + 1]
    source_ends = text.ends.copy()
    source_ends[rows[is_trailing]] = text.origins[starts[is_trailing]]
    run_indices, offsets = expand_groups((ends - starts)[is_trailing])
    return text._replace(ends=source_ends).without(
        starts[is_trailing][run_indices] + offsets
    )
