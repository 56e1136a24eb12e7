"""Column names from a header row, under the two naming rules."""

from __future__ import annotations

import itertools
from collections import defaultdict


def connector_names(header: list, width: int) -> list:
    """Header names where blank gives ``_c<i>`` and a repeated name gets its position appended."""
    texts = [(header[i] if i < len(header) else None) for i in range(width)]
    counts: dict = {}
    for t in texts:
        if t not in (None, ""):
            counts[t] = counts.get(t, 0) + 1
    out = []
    for i, t in enumerate(texts):
        if t in (None, ""):
            out.append(f"_c{i}")
        elif counts[t] > 1:
            out.append(f"{t}{i}")
        else:
            out.append(t)
    return out


def pandas_names(header: list, width: int) -> list:
    """Header names under the pandas rules.

    A blank cell at position i is ``Unnamed: i``.  The first use of a name
    keeps it; each repeat takes the next of ``.1``, ``.2`` ... that no other
    column has.  Given names choose before the ones of blank cells.
    """
    texts = [header[i] if i < len(header) else None for i in range(width)]
    wanted = [t or f"Unnamed: {i}" for i, t in enumerate(texts)]
    taken: set = set()
    suffixes: dict = defaultdict(lambda: itertools.count(1))
    result: dict = {}
    for i in sorted(range(width), key=lambda i: not texts[i]):
        name = wanted[i]
        if name in taken:
            free = (f"{name}.{k}" for k in suffixes[name])
            name = next(c for c in free if c not in taken and c not in wanted)
        taken.add(name)
        result[i] = name
    return [result[i] for i in range(width)]
