"""SentencePiece merge-type (BPE) encoding by backtracking, and decoding.

The merge procedure joins neighbouring pieces by score until none can be joined.
Its result has a local property: a sequence of pieces is the encoding exactly when
every two neighbours, merged again on their own, stay as they are.  So a text is
encoded from left to right by taking the longest piece an Aho-Corasick automaton
finds at each position, stepping to shorter pieces when the neighbours are not
compatible, and going back when none is left.  A bit field remembers positions
from which no continuation exists, so none is tried twice.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from trigscope.llm.batches import by_bytes, read_documents

SPACE = "▁"
NEVER = float("-inf")
DEFAULT_MODEL = "piece_bpe_32k.model"
# Words kept per Python worker; a full cache is emptied, which costs time, never results.
CACHED_WORDS = 800_000
CACHED_LENGTH = 48


class MergeCodec:
    """Encoder and decoder of one merge-type SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        every = range(processor.get_piece_size())
        self.end_id = processor.eos_id()
        self.unknown_id = processor.unk_id()
        self.byte_id: dict[int, int] = {}
        self.piece_id: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.surface: list[bytes | str] = []
        for i in every:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unused(i):
                self.surface.append("")
            elif processor.is_unknown(i):
                self.surface.append(" ⁇ ")
            else:
                self.piece_id[piece] = i
                self.score[piece] = processor.get_score(i)
                self.surface.append(piece.replace(SPACE, " "))
        self.characters = {c for c in self.piece_id if len(c) == 1}
        # Pieces the merge procedure can reach: merged from characters, they come out whole.
        reachable = [p for p in self.piece_id if len(self.merge(p)) == 1]
        self.shorter: dict[str, str | None] = {}
        self.automaton = ahocorasick.Automaton()
        known = set(reachable)
        for piece in reachable:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in known), None)
        self.automaton.make_automaton()
        self.compatible: dict[str, dict[str, bool]] = {}
        self.kept_pairs = 0
        # Pieces never join a space to text before it, so words (with their leading spaces) are encoded
        # apart; a character that no piece holds is a boundary too, which keeps line breaks out of words.
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.piece_id)
        if crossing:
            self.units = re.compile(r".+", re.S)
        elif any("\n" in p for p in self.piece_id):
            self.units = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            self.units = re.compile(f"\n+|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.cache: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The merge procedure itself: join the best-scored neighbours, the leftmost first, until none fit."""
        parts, score = list(text), self.score.get
        while len(parts) > 1:
            joined = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == NEVER:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbours stay as they are when merged again from their characters; kept for next time."""
        if self.kept_pairs >= 4 * CACHED_WORDS:
            self.compatible.clear()
            self.kept_pairs = 0
        self.kept_pairs += 1
        answer = self.compatible.setdefault(left, {})[right] = self.merge(left + right) == [left, right]
        return answer

    def backtrack(self, text: str) -> list[str]:
        """Pieces of a text whose characters all occur in the vocabulary."""
        longest: list[str | None] = [None] * (len(text) + 1)
        for last, (before, piece) in self.automaton.iter(text):
            longest[last - before] = piece  # later ends are longer
        tokens: list[str] = []
        failed = 0  # bit field of positions
        position, piece = 0, longest[0]
        fitting: dict[str, bool] | None = None  # known answers for the last token
        while piece is not None:
            end = position + len(piece)
            if not (failed and failed >> end & 1):
                fit = fitting is None or fitting.get(piece)
                if fit is None:
                    fit = self.fits(tokens[-1], piece)
                if fit:
                    tokens.append(piece)
                    fitting = self.compatible.get(piece) or self.compatible.setdefault(piece, {})
                    position, piece = end, longest[end]
                    continue
            piece = self.shorter[piece]
            if piece is None:
                failed |= 1 << position
                if not tokens:
                    raise ValueError(f"no encoding of {text[:80]!r}")
                piece = tokens.pop()
                position -= len(piece)
                fitting = self.compatible.setdefault(tokens[-1], {}) if tokens else None
        return tokens

    def encode_unit(self, unit: str) -> bytes:
        """Ids of one unit as packed 32-bit integers."""
        ids = array("i")
        runs = [(True, unit)] if self.characters.issuperset(unit) else groupby(unit, self.characters.__contains__)
        for known, run in runs:
            if known:
                ids.extend([self.piece_id[p] for p in self.backtrack("".join(run))])
            elif self.byte_id:
                ids.extend([self.byte_id[b] for b in "".join(run).encode()])
            else:
                ids.append(self.unknown_id)
        packed = ids.tobytes()
        if len(unit) <= CACHED_LENGTH:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[unit] = packed
        return packed

    def encode(self, text: str, end: bool = False) -> np.ndarray:
        """Ids of a text; spaces become visible marks and a text that is not empty gets one in front."""
        packed = b""
        if text:
            cached, make = self.cache.get, self.encode_unit
            units = self.units.findall(SPACE + text.replace(" ", SPACE))
            packed = b"".join([cached(u) or make(u) for u in units])
        ids = np.frombuffer(packed, dtype=np.int32)
        return np.append(ids, np.int32(self.end_id)) if end else ids

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: pieces joined, byte runs read as UTF-8, the one space in front taken off."""
        surface = self.surface
        parts = [surface[i] for i in ids.tolist()]
        while parts and parts[0] == "" and len(parts) > 1:
            parts.pop(0)
        if parts and isinstance(parts[0], str) and parts[0].startswith(" "):
            parts[0] = parts[0][1:]
        try:
            return "".join(parts)
        except TypeError:
            joined = []
            for kind, run in groupby(parts, type):
                joined.append("".join(run) if kind is str else b"".join(run).decode("utf-8", "replace"))
            return "".join(joined)


def load_model(path: str | None = None) -> bytes:
    """Model file as bytes; without a path, the default model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as file:
        return file.read()


_codecs: dict[bytes, MergeCodec] = {}


def codec_of(model: bytes) -> MergeCodec:
    """The codec of a model, built once in each Python process."""
    if model not in _codecs:
        _codecs[model] = MergeCodec(model)
    return _codecs[model]


def encode_and_decode(docs: DataFrame, model_path: str | None = None, text: str = "text", end: bool = True) -> DataFrame:
    """All rows and columns of ``docs`` with ``ids`` array<int> and ``decoded`` string added.

    A null or empty text has only the end id and decodes to the empty text.  Existing
    columns named ``ids`` or ``decoded`` are replaced.  Texts of any length are encoded whole.
    The model file (a fixed size, under a megabyte) is broadcast from the driver.
    """
    docs = docs.drop("ids", "decoded")
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))
    columns = docs.columns

    def run(batches):
        codec = codec_of(model.value)
        for piece in by_bytes(batches, text, 1 << 20):
            ids, decoded = [], []
            for value in piece.column(text).to_pylist():
                ids.append(codec.encode(value or "", end))
                decoded.append(codec.decode(ids[-1]))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*piece.columns, lists, pa.array(decoded, pa.string())], names=[*columns, "ids", "decoded"])

    schema = StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])
    return docs.mapInArrow(run, schema)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document, with an end id."""
    coded = encode_and_decode(read_documents(spark, folder).select("doc_id", "text"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
