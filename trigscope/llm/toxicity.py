"""Toxicity by a weighted finite-state pattern grammar.

A lexicon turns words into symbols: insults and threats with a weight, targets
("you"), negations ("not") and reporting verbs ("said").  Four small transducers read
the symbols of a clause, each changing how much an insult or threat in it counts:
more when it is aimed at somebody, little when it is negated or when somebody else's
words are reported.  They are composed into one table, so a clause is scored in one
pass.  A text's clause weights are summed and turned into a probability.

The lexicon starts from a few plain threats.  Insults are word stems learned from labelled
texts, so it follows languages and wordings for which nobody wrote a list.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigscope.llm.batches import by_bytes, map_slices, read_documents, written
from trigscope.sources.tables import read_table

THREATS = ("destroy", "hurt", "kill", "punch", "shoot", "stab", "strangle")
TARGETS = {"you", "your", "he", "she", "they", "him", "her", "them", "du", "ihr", "sie", "tu", "vous", "il", "usted", "él"}
NEGATIONS = {"not", "no", "never", "nobody", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca"}
REPORTS = {"said", "says", "called", "quoted", "wrote", "reported", "claimed", "sagte", "schrieb", "dijo", "escribió"}
PRIOR_WEIGHT = 3.0
# A stem is learned if its log odds (toxic against clean) are likely above LEAST_ODDS. It weighs what they exceed
# NEUTRAL_ODDS by, so that chance sightings of weak stems in a long text don't add up to an insult.
LEAST_ODDS, NEUTRAL_ODDS, MOST_WEIGHT = 2.5, 1.5, 6.0
# Slope and offset of the score's line without labels: a text of weight 4 scores one half.
PLAIN_LINE = (4 / math.log(5), -4.0)

CLAUSE_END = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
STEM_LENGTHS = range(4, 11)

# Each transducer: state -> {symbol: next state}, and the factor a state puts on the next insult or threat.
# Symbols: i insult, h threat, t target, n negation, r report, w any other word.
TARGETED = ({0: {"t": 1}, 1: {}}, (1.0, 1.25))
NEGATED = ({0: {"n": 1}, 1: {"w": 2, "t": 2, "n": 1, "i": 0, "h": 0}, 2: {"w": 0, "t": 0, "n": 1, "i": 0, "h": 0}}, (1.0, 0.3, 0.3))
REPORTED = ({0: {"r": 1}, 1: {}}, (1.0, 0.4))
AIMED_THREAT = ({0: {"h": 1}, 1: {"h": 1}}, (1.0, 1.25))


def compose(*machines: tuple[dict, tuple]) -> tuple[dict, dict]:
    """Product of transducers: one transition table and one factor for each joint state."""
    arcs, factor = {}, {}
    for state in product(*(range(len(m[1])) for m in machines)):
        factor[state] = math.prod(m[1][s] for m, s in zip(machines, state))
        for symbol in "ihtnrw":
            arcs[state, symbol] = tuple(m[0][s].get(symbol, s) for m, s in zip(machines, state))
    return arcs, factor


ARCS, FACTOR = compose(TARGETED, NEGATED, REPORTED, AIMED_THREAT)
START = (0, 0, 0, 0)


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with their symbol and weight, and the line that turns the logarithm of a text's weight into a score."""

    stems: tuple[tuple[str, str, float], ...]
    slope: float = PLAIN_LINE[0]
    offset: float = PLAIN_LINE[1]


class Grammar:
    """The compiled lexicon of a model; built once in each Python process."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for stem, symbol, weight in model.stems:
            self.automaton.add_word(stem, (len(stem), symbol, weight))
        self.automaton.make_automaton()

    def hits(self, text: str) -> dict[int, tuple[str, float]]:
        """Start of each word that begins with a stem, with the longest stem's symbol and weight."""
        found = {}
        if len(self.automaton):
            for last, (length, symbol, weight) in self.automaton.iter(text):
                start = last - length + 1
                if start == 0 or not text[start - 1].isalnum():
                    found[start] = (symbol, weight)
        return found

    def clauses(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, weight) of every clause that holds an insult or threat."""
        text = text.lower()
        if len(text) == 0 or not (hits := self.hits(text)):
            return []
        out, done = [], -1
        for at in sorted(hits):
            if at < done:
                continue
            start = max((text.rfind(mark, 0, at) for mark in ".!?;:\n")) + 1
            stop = CLAUSE_END.search(text, at)
            done = stop.start() if stop else len(text)
            out.append((start, done, self.weigh(text, start, done, hits)))
        return out

    def weigh(self, text: str, start: int, end: int, hits: dict[int, tuple[str, float]]) -> float:
        state, total = START, 0.0
        for word in WORD.finditer(text, start, end):
            symbol, weight = hits.get(word.start(), ("", 0.0))
            if symbol:
                total += weight * FACTOR[state]
            else:
                token = word.group()
                symbol = "t" if token in TARGETS else "n" if token in NEGATIONS else "r" if token in REPORTS else "w"
            state = ARCS[state, symbol]
        return total

    def weight(self, text: str | None) -> float:
        return sum(w for _, _, w in self.clauses(text or ""))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.model.slope * math.log1p(self.weight(text)) + self.model.offset))))


_grammars: dict[ToxicityModel, Grammar] = {}


def grammar_of(model: ToxicityModel) -> Grammar:
    if model not in _grammars:
        _grammars[model] = Grammar(model)
    return _grammars[model]


def base_stems() -> list[tuple[str, str, float]]:
    return [(w, "h", PRIOR_WEIGHT) for w in THREATS]


def text_stems(text: str | None) -> set[str]:
    """Prefixes of 4 to 10 letters of a text's words."""
    words = set(WORD.findall((text or "").lower()))
    return {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n}


def sketch(text: str | None) -> int:
    """Smallest hash among a text's runs of three words, which near copies mostly share."""
    words = (text or "").lower().split()
    return min(xxhash.xxh3_64_intdigest(" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))) >> 1


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 8_000) -> ToxicityModel:
    """Learn stems and the score's line from labelled texts.

    ``labels`` has doc_id and toxic (0 or 1; null rows are skipped).  At most
    ``per_class`` labelled rows of each class are used, picked by a hash of doc_id.  A learned stem
    is in at least one of 200 toxic texts, so their length bounds how many reach the driver.
    Near copies count once for the stems: otherwise the chance words of a copied text would look telling.
    The line is fitted as if to all labels: a sampled row counts for its share of its class.
    Without rows of both classes only the plain threats count.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    labelled = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(per_class).unionAll(known.where("toxic = 0").orderBy(order, "doc_id").limit(per_class))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text"), "toxicity-sample")

    def sketched(batch: pa.RecordBatch) -> pa.RecordBatch:
        sketches = pa.array(map(sketch, batch.column("text").to_pylist()), pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns, sketches], names=["toxic", "text", "sketch"])

    different = map_slices(sample, sketched, "toxic int, text string, sketch long").groupBy("toxic", "sketch").agg(F.min("text").alias("text"))
    different = written(different, "toxicity-different")

    def count(batches):
        seen: Counter = Counter()
        toxic_seen: Counter = Counter()
        for batch in by_bytes(batches):
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                (toxic_seen if toxic else seen).update(text_stems(text))
        stems = [s for s in toxic_seen if toxic_seen[s] > 0]
        rare = [s for s in seen if s not in toxic_seen]
        every = stems + rare
        yield pa.RecordBatch.from_arrays(
            [pa.array(every, pa.string()), pa.array([toxic_seen[s] for s in every], pa.int64()), pa.array([seen[s] for s in every], pa.int64())],
            names=["stem", "n_toxic", "n_clean"],
        )

    sizes = {r["toxic"]: r["n"] for r in different.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(tuple(base_stems()))
    counts = different.mapInArrow(count, "stem string, n_toxic long, n_clean long").groupBy("stem").agg(F.sum("n_toxic").alias("a"), F.sum("n_clean").alias("b"))
    odds = F.log((F.col("a") + 0.5) / (toxic + 1)) - F.log((F.col("b") + 0.5) / (clean + 1))
    # One standard error below the estimate: the bound rises towards the true odds as the sample grows.
    likely = odds - F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    telling = counts.where(F.col("a") >= max(4, 0.005 * toxic)).select("stem", "a", odds.alias("odds"), likely.alias("likely")).where(F.col("likely") > LEAST_ODDS)
    rows = telling.collect()
    stems = {word: (symbol, weight) for word, symbol, weight in base_stems()}
    listed = tuple(stems)
    for row in sorted(rows, key=lambda row: (len(row["stem"]), row["stem"])):
        stem = row["stem"]
        weight, least = (min(MOST_WEIGHT, row[c] - NEUTRAL_ODDS) for c in ("odds", "likely"))
        shorter = [stems[stem[:n]][1] for n in range(4, len(stem)) if stem[:n] in stems]
        if stem in listed:
            stems[stem] = (stems[stem][0], weight)
        elif not any(word.startswith(stem) for word in listed) and (not shorter or least > shorter[-1]):
            stems[stem] = ("i", weight)  # a shorter stem stands for those that begin with it, unless they tell more
    model = ToxicityModel(tuple((word, symbol, weight) for word, (symbol, weight) in sorted(stems.items())))

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = [grammar_of(model).weight(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(weights, pa.float64())], names=["toxic", "weight"])

    points = map_slices(sample, weigh, "toxic int, weight double").collect()
    stands_for = [max(1.0, labelled[r["toxic"]] / per_class) for r in points]
    slope, offset = fit_line(np.array([r["weight"] for r in points]), np.array([r["toxic"] for r in points], dtype=float), np.array(stands_for))
    return ToxicityModel(model.stems, slope, offset)


def fit_line(weight: np.ndarray, toxic: np.ndarray, stands_for: np.ndarray) -> tuple[float, float]:
    """Logistic regression on the logarithm of the weight, drawn a little towards the plain word list's line.

    Each text counts as often as ``stands_for`` says.  The logarithm keeps a few long clean texts with many chance
    sightings from tilting the line.  Newton steps are halved until they improve the fit: whole steps can miss the
    optimum for good where the weight tells the classes apart almost without fault.
    """
    x = np.stack([np.log1p(weight), np.ones_like(weight)], axis=1)
    plain = np.array(PLAIN_LINE)

    def loss(w: np.ndarray) -> float:
        return stands_for @ (np.logaddexp(0, x @ w) - toxic * (x @ w)) + 5e-3 * np.sum((w - plain) ** 2)

    w = plain
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        gradient = x.T @ (stands_for * (p - toxic)) + 1e-2 * (w - plain)
        hessian = (x * (stands_for * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-9:
            break
        while loss(w - step) > loss(w) - 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return max(0.05, float(w[0])), float(w[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts score as texts without any match.

    Repeated rows give repeated results; columns other than doc_id and text are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [grammar_of(model).score(text) for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_slices(docs.select("doc_id", "text"), run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([grammar_of(model).score(text) < threshold for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(lambda batches: map(run, by_bytes(batches)), docs.schema)


def held_out() -> F.Column:
    """A fifth of all documents, by a checksum of doc_id, that no model here learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_documents(spark, folder)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
