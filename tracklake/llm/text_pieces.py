"""Cut texts for byte-level BPE into short pieces that are encoded once and looked up after that.

The split patterns of byte-level BPE let a single space only begin a piece. A
text may therefore be cut at each space between two visible characters, and the
parts, the later ones with their space, encode to the same ids as the whole.
Nearly all parts are words, which repeat, so a bounded cache of encoded parts
does most of the work.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

_CUT = re.compile(r" (?=\S)(?<=\S )")
CACHED_PARTS = 800_000
LINE_PARTS = 500


class PieceCache:
    """Encoded parts as bytes. ``encode`` turns a list of new parts into a list of their ids' bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = CACHED_PARTS):
        self.encode, self.most = encode, most
        self.later: dict[str, bytes] = {}  # parts after a space, kept without it
        self.whole: dict[str, bytes] = {}  # first parts, and all parts of texts with other white space beside a space

    def _learn(self, cache: dict[str, bytes], parts: set[str], space: str = "") -> None:
        new = list(parts.difference(cache))
        if new:
            cache.update(zip(new, self.encode([space + part for part in new] if space else new)))

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; nothing for null and empty texts."""
        for cache in (self.later, self.whole):
            if len(cache) > self.most:
                cache.clear()
        parts = [(text or "").split(" ") for text in texts]
        heads = [part.pop(0) for part in parts]
        # In most texts each space stands between visible characters. Others have a part that is empty or has
        # white space at an edge; such parts are never learned as later ones.
        new = set().union(*parts).difference(self.later)
        loose = {part for part in new.union(heads) if not part or part[0].isspace() or part[-1].isspace()}
        odd = [place for place, part in enumerate(parts) if loose and (heads[place] in loose or not loose.isdisjoint(part))]
        self._learn(self.later, new - loose, " ")
        cut = {place: _CUT.split(texts[place] or "") for place in odd}
        cut = {place: part[:1] + [" " + each for each in part[1:]] for place, part in cut.items()}
        self._learn(self.whole, set(heads).difference(loose).union(*cut.values()))
        later, whole = self.later.__getitem__, self.whole.__getitem__
        return [b"".join(map(whole, cut[place])) if place in cut else whole(head) + b"".join(map(later, part))
                for place, (head, part) in enumerate(zip(heads, parts))]


def encode_joined(parts: list[str], encode: Callable[[list[str]], list[np.ndarray]], begins_with_space: np.ndarray) -> list[bytes]:
    """Encode parts for a ``PieceCache``, hundreds of them as one string where that gives the same ids.

    ``encode`` gives the ids of each string; ``begins_with_space`` tells for each id whether its token
    does. In a string of parts whose only space is their first character, these tokens begin the parts.
    """
    joined = [place for place, part in enumerate(parts) if part.rfind(" ") == 0]
    alone = [place for place, part in enumerate(parts) if part.rfind(" ") != 0]
    lines = [joined[at:at + LINE_PARTS] for at in range(0, len(joined), LINE_PARTS)]
    found = encode(["".join([parts[place] for place in line]) for line in lines] + [parts[place] for place in alone])
    out = [b""] * len(parts)
    for line, ids in zip(lines, found):
        data, size = ids.tobytes(), ids.itemsize
        cuts = [*(np.flatnonzero(begins_with_space[ids]) * size).tolist(), len(data)]
        if len(cuts) != len(line) + 1:
            raise ValueError("the tokenizer lets a space stand inside a token")
        for place, start, end in zip(line, cuts, cuts[1:]):
            out[place] = data[start:end]
    for place, ids in zip(alone, found[len(lines):]):
        out[place] = ids.tobytes()
    return out


def in_groups(texts: list[str | None], most: int = 4_000_000):
    """Consecutive texts of about ``most`` characters in total; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text or "") > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group
