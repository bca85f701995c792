"""Document fingerprints that tell how much two versions differ.

A text is cut into paragraphs, and long paragraphs at words picked by their hash, so an
edit changes only the pieces it touches.  The pieces' digests go into an invertible
Bloom lookup table: each is added to three cells that keep a count, a sum of digests and
a sum of checks.  Subtracting two tables cancels what the texts share; peeling cells
with a single digest then recovers the pieces that differ.  If too many differ for
the table, the pair is compared again with one twice as large.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trigscope.llm.batches import by_bytes
from trigscope.llm.rolling import BYTE_VALUES, PrefixHash, mixed

CELLS = 15  # of a stored fingerprint: three tables of five
PIECE_WORDS = 8
PLACE_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Pieces:
    """Digests of the pieces of many texts, ordered by text."""

    text: np.ndarray
    digest: np.ndarray
    count: np.ndarray  # pieces of each text


def pieces(texts: list[str]) -> Pieces:
    """Cut texts at line ends and after about every eighth word; a repeated piece counts by its occurrence."""
    encoded = [t.encode() for t in texts]
    octets = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
    gap = SPACE[octets]
    start = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    hashes = PrefixHash(BYTE_VALUES[octets])
    lines = np.cumsum(octets == 10)
    last = mixed(hashes.ranges(start, end)) % np.uint64(PIECE_WORDS) == 0
    last[:-1] |= lines[start[1:]] != lines[end[:-1] - 1]
    last[-1:] = True
    closing = np.flatnonzero(last)
    opening = np.concatenate([[0], closing[:-1] + 1])[: len(closing)]
    digest = mixed(hashes.ranges(start[opening], end[closing]))
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in encoded], dtype=np.int64)])
    text = np.searchsorted(begins + 1, start[opening], "right") - 1
    order = np.lexsort((digest, text))
    text, digest = text[order], digest[order]
    new = np.concatenate([np.ones(min(1, len(text)), bool), (np.diff(text) != 0) | (digest[1:] != digest[:-1])])
    again = np.arange(len(text)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return Pieces(text, mixed(digest + again.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)), np.bincount(text, minlength=len(texts)))


def places(text: np.ndarray, digest: np.ndarray, cells: int) -> list[np.ndarray]:
    """The three cells of each digest, one in each third of its text's table."""
    third = cells // 3
    return [text * cells + i * third + (mixed(digest * factor) % np.uint64(third)).astype(np.int64) for i, factor in enumerate(PLACE_FACTORS)]


def fill(table: np.ndarray, text: np.ndarray, digest: np.ndarray, sign: np.ndarray | int, cells: int) -> None:
    """Add digests (sign 1) to, or take them (sign -1) from, the tables of their texts."""
    sign = np.broadcast_to(np.asarray(sign, np.int64), digest.shape).astype(np.uint64)
    for place in places(text, digest, cells):
        np.add.at(table[0], place, sign)
        np.add.at(table[1], place, sign * digest)
        np.add.at(table[2], place, sign * mixed(digest))


def fingerprints(found: Pieces) -> list[str]:
    """The tables of the stored size as text; equal texts have equal ones."""
    table = np.zeros((3, len(found.count) * CELLS), np.uint64)
    fill(table, found.text, found.digest, 1, CELLS)
    each = table.reshape(3, -1, CELLS).transpose(1, 0, 2).copy()
    return [base64.b64encode(cells.tobytes()).decode() for cells in each]


def differing(a: Pieces, b: Pieces) -> tuple[Pieces, Pieces]:
    """The pieces that only the first text of each pair has, and those that only the second has, recovered by peeling."""
    pairs = len(a.count)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    waiting, cells = np.arange(pairs), CELLS
    while len(waiting):
        number = np.full(pairs, -1)
        number[waiting] = np.arange(len(waiting))
        table = np.zeros((3, len(waiting) * cells), np.uint64)
        for side, sign in ((a, 1), (b, -1)):
            own = number[side.text] >= 0
            fill(table, number[side.text[own]], side.digest[own], sign, cells)
        peeled = found[:1]
        while True:
            count, key, check = table
            sign = count.astype(np.int64)
            single = np.flatnonzero(np.abs(sign) == 1)
            digest = key[single] * count[single]
            pure = check[single] * count[single] == mixed(digest)
            single, digest = single[pure], digest[pure]
            if not len(single):
                break
            text, sign = single // cells, sign[single]
            _, once = np.unique(np.stack([text.astype(np.uint64), digest]), axis=1, return_index=True)
            fill(table, text[once], digest[once], -sign[once], cells)
            peeled.append((text[once], digest[once], sign[once]))
        solved = ~table.reshape(3, len(waiting), cells).any(axis=(0, 2))
        text, digest, sign = map(np.concatenate, zip(*peeled))
        done = solved[text]
        found.append((waiting[text[done]], digest[done], sign[done]))
        waiting, cells = waiting[~solved], cells * 2
    text, digest, sign = map(np.concatenate, zip(*found))
    order = np.lexsort((digest, text))
    text, digest, sign = text[order], digest[order], sign[order]
    return tuple(Pieces(text[sign == s], digest[sign == s], np.bincount(text[sign == s], minlength=pairs)) for s in (1, -1))


def comparison(a: Pieces, b: Pieces) -> list[pa.Array]:
    """Share of pieces that two texts have in common (1 if neither has any), and the digests that only one has."""
    both, only = a.count + b.count, differing(a, b)
    near = np.where(both == 0, 1.0, 1 - (only[0].count + only[1].count) / np.maximum(both, 1))
    return [pa.array(near), *(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(o.count)]).astype(np.int32), o.digest.view(np.int64)) for o in only)]


def compare_versions(docs: DataFrame, versions: dict[str, str], text: str = "text") -> DataFrame:
    """Fingerprints of ``text`` and of other versions of it in the same row, and how alike they are.

    ``versions`` maps columns with another text to a name; for each the result has
    ``<name>_fingerprint``, ``near_<name>`` (0 to 1), and the digests of the pieces that differ: ``<name>_lacks`` holds
    those that only ``text`` has and ``<name>_adds`` those that only the other version has.  The columns with texts are
    dropped, all others kept; a column with a clashing name is replaced.  Null texts count as empty.
    """
    names = list(versions.values())
    added = {"fingerprint": "string"} | {f"{n}_fingerprint": "string" for n in names}
    for n in names:
        added |= {f"near_{n}": "double", f"{n}_lacks": "array<bigint>", f"{n}_adds": "array<bigint>"}
    kept = [f for f in docs.schema if f.name not in {text, *versions, *added}]

    def run(batches):
        for piece in by_bytes(batches, text, 1 << 20):
            read = lambda column: pieces([t or "" for t in piece.column(column).to_pylist()])
            own, others = read(text), [read(column) for column in versions]
            values = [*map(fingerprints, (own, *others)), *(column for other in others for column in comparison(own, other))]
            yield pa.RecordBatch.from_arrays([*(piece.column(f.name) for f in kept), *map(pa.array, values)], names=[*(f.name for f in kept), *added])

    ddl = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{name}` {kind}" for name, kind in added.items()]
    return docs.select(*(f.name for f in kept), text, *versions).mapInArrow(run, ", ".join(ddl))
