"""Toxicity by a weighted grammar of clauses.

Words become signs: an insult, a threat, a person aimed at, a negation, a
report of what others said.  Small transducers each read the signs of a clause
and weigh the insults and threats in it: one for whom they are aimed at, one
for negation, one for reported speech.  Their composition is one finite-state
machine, and a clause's score is the sum of what it lets through.  A threat
counts little until its victim is named: after it ("kill you"), or before it by
a word that can't be its subject ("dich umbringen").

Insults are stems learned from labelled documents, with the evidence for each
as its weight; the other signs are listed here.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.quality import labelled_sample

#: Labelled documents that are learned from at most.
MAX_LABELLED = 20_000
#: Letters of a stem, toxic documents that must have it, and share of its documents that must be toxic.
STEM, LEAST_DOCUMENTS, LEAST_SHARE = range(4, 9), 5, 0.9
CLAUSE_END = re.compile(r"[.!?;:,|\n]+")
WORD = re.compile(r"[^\W\d_]+")

#: Signs of words in English, German, French and Spanish.
SIGNS = {
    "threat": "",  # by their stems, see below
    "aim": "you your he she they du ihr sie tu vous ils tú usted ustedes ellos",
    "victim": "him them dich dir euch ihn ihm toi te os",
    "not": "not no never nor nicht kein keine nie ne pas jamais nunca",
    "said": "said says wrote called claimed sagte schrieb nannte dit écrit dijo escribió llamó",
}
WORD_SIGNS = {word: sign for sign, words in SIGNS.items() for word in words.split()}
#: How threats begin in these languages, and how many letters may follow.
THREATS, ENDING = frozenset("kill hurt destroy beat murder strangl stab töte umbring umgebracht schlag tuer frapp étrangl matar mataré golpe".split()), 3
THREAT_STEMS = range(min(map(len, THREATS)), max(map(len, THREATS)) + 1)

#: Transducers: per state and sign, the next state and the weight of what is let through.  Other signs change nothing.
#: Insults and threats are let through where they stand, the rest of a threat's weight where its victim is named.
AIMED = {
    ("far", "insult"): ("far", 1.0), ("far", "threat"): ("threatened", 0.2), ("far", "aim"): ("near", 0.0), ("far", "victim"): ("held", 0.0),
    ("near", "insult"): ("near", 1.5), ("near", "threat"): ("threatened", 0.2), ("near", "aim"): ("near", 0.0), ("near", "victim"): ("held", 0.0),
    ("held", "insult"): ("held", 1.5), ("held", "threat"): ("held", 2.0), ("held", "aim"): ("held", 0.0), ("held", "victim"): ("held", 0.0),
    ("threatened", "insult"): ("threatened", 1.0), ("threatened", "threat"): ("threatened", 0.2),
    ("threatened", "aim"): ("near", 1.8), ("threatened", "victim"): ("held", 1.8)}
NEGATED = {("plain", "not"): ("denied", 1.0), ("denied", "insult"): ("plain", 0.5), ("denied", "threat"): ("spared", 0.2),
           ("spared", "aim"): ("plain", 0.2), ("spared", "victim"): ("plain", 0.2)}
REPORTED = {("own", "said"): ("others", 1.0), ("others", "insult"): ("others", 0.7), ("others", "threat"): ("others", 0.5),
            ("others", "aim"): ("others", 0.5), ("others", "victim"): ("others", 0.5)}
#: Signs that only change states.
SILENT = ("not", "said")


def compose(*machines: dict) -> dict:
    """One machine that runs all at once: states are combined, weights multiplied.  Each starts in its first state."""
    start = tuple(next(iter(m))[0] for m in machines)
    table, seen, new = {}, {start}, [start]
    while new:
        state = new.pop()
        for sign in ("insult", *SIGNS):
            steps = [m.get((s, sign), (s, 1.0)) for m, s in zip(machines, state, strict=True)]
            to = tuple(s for s, _ in steps)
            table[state, sign] = to, float(np.prod([w for _, w in steps]))
            if to not in seen:
                seen.add(to)
                new.append(to)
    return table


GRAMMAR, START = compose(AIMED, NEGATED, REPORTED), ("far", "plain", "own")


@dataclass
class ToxicityModel:
    """Learned stems with their weights, and how clause scores become a probability."""

    stems: dict[str, float]
    bias: float = -2.0
    slope: float = 1.0
    _found: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_found": None}

    def _search(self):
        if self._found is None:
            import ahocorasick

            self._found = ahocorasick.Automaton()
            for word in THREATS.union(self.stems):
                self._found.add_word(word, len(word))
            self._found.make_automaton()
        return self._found

    def sign(self, word: str) -> tuple[str | None, float]:
        """A word's sign and weight: an insult if it begins with a learned stem or is a learned short word."""
        for n in STEM:
            if (weight := self.stems.get(word[:n])) is not None:
                return "insult", weight
        if any(word[:n] in THREATS and len(word) - n <= ENDING for n in THREAT_STEMS):
            return "threat", 1.0
        return WORD_SIGNS.get(word), 1.0

    def clauses(self, text: str) -> list[tuple[str, float]]:
        """Clauses with an insult or threat, and their scores."""
        lower = text.lower()
        starts = [at + 1 - n for at, n in self._search().iter(lower) if at < n or not lower[at - n].isalpha()]
        if not starts:
            return []
        ends = [m.end() for m in CLAUSE_END.finditer(lower)]
        places = sorted({bisect.bisect_right(ends, at) for at in starts})
        out = []
        for k in places:
            clause = lower[ends[k - 1] if k else 0:ends[k] if k < len(ends) else len(lower)]
            state, score = START, 0.0
            for word in WORD.findall(clause):
                sign, weight = self.sign(word)
                if sign:
                    state, factor = GRAMMAR[state, sign]
                    score += weight * factor * (sign not in SILENT)
            if score:
                out.append((clause.strip(), score))
        return out

    def evidence(self, text: str) -> float:
        return float(np.log1p(sum(score for _, score in self.clauses(text))))

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-(self.bias + self.slope * self.evidence(text)))))


def _stems(text: str) -> set[str]:
    """Beginnings of the text's words; words too short for a stem are whole, without those that are other signs."""
    words = set(WORD.findall(text.lower()))
    return {word[:n] for n in STEM for word in words if len(word) >= n} | {word for word in words - WORD_SIGNS.keys() if len(word) < STEM[0]}


def learn_stems(sample: DataFrame) -> dict[str, float]:
    """Stems that toxic documents have and others hardly do, weighted by their log-odds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
                seen[label.as_py() > 0].update(_stems(text.as_py() or ""))
        terms = [*{*seen[0], *seen[1]}]
        yield pa.record_batch([pa.array(terms, pa.string()), *(pa.array([s[t] for t in terms], pa.int64()) for s in seen)], names=["stem", "others", "toxic"])

    totals = sample.mapInArrow(count, "stem string, others long, toxic long").groupBy("stem").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))
    good = totals.filter((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * (F.col("toxic") + F.col("others"))))
    rows = good.orderBy("stem").collect()  # no more than the sample of labelled documents can hold
    found = {r.stem: float(np.log((r.toxic + 0.5) / (r.others + 0.5))) for r in rows}
    # A stem says nothing new where a shorter one of it is known.
    return {s: w for s, w in found.items() if not any(s[:n] in found for n in range(STEM[0], len(s)))}


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, label``), at most ``most`` of them."""
    sample = labelled_sample(docs, labels, most)
    model = ToxicityModel(learn_stems(sample))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([model.evidence(t.as_py() or "") for t in batch.column("text")], pa.float64()), batch.column("label")], names=["evidence", "label"])

    rows = sample.mapInArrow(weigh, "evidence double, label double").orderBy("evidence", "label").collect()
    x, y = np.array([r.evidence for r in rows]), np.array([r.label for r in rows])
    line = np.array([model.bias, model.slope])
    features = np.stack([np.ones(len(x)), x])
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(line @ features, -30, 30)))
        # Newton's method, held back a little so that labels that part cleanly give finite weights.
        line -= np.linalg.solve((features * p * (1 - p)) @ features.T + 0.1 * np.eye(2), features @ (p - y) + 0.1 * line)
    model.bias, model.slope = float(line[0]), max(float(line[1]), 0.0)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (any columns and ``text``) with ``score`` instead of the text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # stems of the labelled sample
    rest = [c for c in docs.columns if c not in ("text", "score")]
    schema = docs.select(*(f"`{c}`" for c in rest), F.lit(0.0).alias("score")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py() or "") for t in batch.column("text")], pa.float64())
            yield pa.record_batch([*(batch.column(c) for c in rest), scores], names=[*rest, "score"])

    return docs.select(*(f"`{c}`" for c in [*rest, "text"])).mapInArrow(of, schema)
