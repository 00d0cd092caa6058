"""Toxicity as a weighted pattern grammar over clauses.

Five small transducers read the word classes of a clause: insults and threats
write their weight, a target before or after them raises it, negation and
reported speech lower it.  They are composed into one table, so a clause is
scored in a single pass.
Insulting words are learned from labelled documents, as whole words and as
word beginnings, which also covers languages without a word list here.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.quality import labelled_sample

# Starting vocabulary of each word class; training adds insults to it.
INSULTS = "idiot idiots moron morons stupid dumb loser losers scum trash pathetic worthless disgusting clown fool".split()
THREATS = "kill hurt destroy punish beat burn shoot stab töten schlagen tuer frapper matar golpear".split()
TARGETS = "you your you're he she him her they them these those du ihr dich euch tu toi vous ils ellos tú ustedes".split()
NEGATIONS = "not no never isn't aren't don't without nicht kein keine nie pas jamais aucun nunca jamás ni".split()
REPORTS = "said says called wrote quoted reported claims sagte schrieb dit écrit dijo escribió".split()

INSULT, THREAT, TARGET, NEGATION, REPORT, END = "insult", "threat", "target", "negation", "report", "end"
ENDS = (".", "!", "?", ";", ":")
PREFIX_LENGTHS = (5, 6, 7, 8)


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, word class) -> (next state, output); on others it stays and
    gives ``other``: 0 where outputs are weights, 1 where they are factors."""

    arcs: dict[tuple[int, str], tuple[int, float]]
    other: float = 1.0
    states: int = 2

    def step(self, state: int, kind: str) -> tuple[int, float]:
        return self.arcs.get((state, kind), (state, self.other))


# These write weights.  A threat without a target weighs little; one that follows adds the rest.
INSULTED = Transducer({(0, INSULT): (0, 1.0)}, other=0.0, states=1)
THREATENED = Transducer({(0, THREAT): (1, 0.25), (1, THREAT): (1, 0.25), (1, TARGET): (0, 1.75)}, other=0.0)
# These change what the others write.  Only the first target of a clause can complete a threat before it.
TARGETED = Transducer({(0, TARGET): (1, 1.0), (1, TARGET): (1, 0.0), (1, INSULT): (1, 1.5), (1, THREAT): (1, 8.0)})
NEGATED = Transducer({(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.4), (1, THREAT): (2, 0.2),
                      (2, TARGET): (0, 0.2), (2, NEGATION): (1, 1.0), (2, THREAT): (0, 1.0)}, states=3)
REPORTED = Transducer({(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.5), (1, THREAT): (1, 0.4), (1, TARGET): (1, 0.4)})


def compose(writers: list[Transducer], changers: list[Transducer]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """The product of transducers that read the same words: weights add up and
    are multiplied by all factors."""
    table, parts = {}, writers + changers
    for state in product(*(range(p.states) for p in parts)):
        for kind in (INSULT, THREAT, TARGET, NEGATION, REPORT):
            steps = [p.step(s, kind) for p, s in zip(parts, state)]
            outputs = [out for _, out in steps]
            table[state, kind] = (tuple(s for s, _ in steps), float(sum(outputs[:len(writers)]) * np.prod(outputs[len(writers):])))
    return table


GRAMMAR = compose([INSULTED, THREATENED], [TARGETED, NEGATED, REPORTED])
START = (0, 0, 0, 0, 0)


def _stem(token: str) -> str:
    return token.strip(".,!?;:\"'()[]{}|*%$&#-")


class WordClasses(dict):
    """Token -> (class, weight, ends a clause), or None for a plain word;
    filled as tokens appear and emptied when it holds ``most`` tokens."""

    def __init__(self, insults: dict[str, float], most: int = 500_000):
        super().__init__()
        self.insults, self.most = insults, most
        self.fixed = {w: kind for kind, words in (
            (REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS)) for w in words}

    def __missing__(self, token: str):
        word = _stem(token)
        weight = max((self.insults.get(w, 0.0) for w in (word, *(word[:n] + "*" for n in PREFIX_LENGTHS))), default=0.0)
        kind = INSULT if weight else self.fixed.get(word)
        found = (kind, weight or 1.0, token.endswith(ENDS)) if kind or token.endswith(ENDS) else None
        if len(self) >= self.most:
            self.clear()
        self[token] = found
        return found


def clause_scores(text: str | None, classes: WordClasses) -> list[float]:
    """The weight of every clause in which the grammar matches."""
    out, state, total = [], START, 0.0
    for found in filter(None, map(classes.__getitem__, (text or "").lower().replace("\n", " . ").split())):
        kind, weight, ends = found
        if kind:
            state, output = GRAMMAR[state, kind]
            total += weight * output
        if ends:
            if total:
                out.append(total)
            state, total = START, 0.0
    return [*out, total] if total else out


def _evidence(text: str | None, classes: WordClasses) -> list[float]:
    scores = clause_scores(text, classes)
    total = sum(scores)
    return [np.log1p(total), min(len(scores), 5), max(scores, default=0.0),
            100 * total / (20 + len(text or "") / 6), 1.0]


@dataclass(frozen=True)
class ToxicityModel:
    insults: dict[str, float]
    weights: np.ndarray

    def predict(self, texts, classes: WordClasses | None = None) -> np.ndarray:
        classes = classes or WordClasses(self.insults)
        x = np.array([_evidence(t, classes) for t in texts], float).reshape(len(texts), len(self.weights))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def _terms(text: str | None) -> set[str]:
    words = {_stem(w) for w in (text or "").lower().split()}
    return words | {w[:n] + "*" for w in words for n in PREFIX_LENGTHS if len(w) > n}


def learn_insults(counts: pd.DataFrame, toxic: int, clean: int, most: int = 5_000) -> dict[str, float]:
    """Weights of terms (columns term, toxic, clean: numbers of documents) that
    are far likelier in toxic documents; the seed words always count."""
    lift = np.log((counts["toxic"] + 0.1) / (toxic + 1)) - np.log((counts["clean"] + 0.5) / (clean + 1))
    strong = counts.assign(w=lift)[(lift > 2.5) & (counts["toxic"] >= 6)]
    strong = strong.sort_values(["w", "term"], ascending=[False, True]).head(most)
    return dict.fromkeys(INSULTS, 1.0) | {t: min(1.0, w / 5) for t, w in zip(strong["term"], strong["w"])}


def fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps; the last column is the constant."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                 text_col: str = "text", max_rows: int = 30_000) -> ToxicityModel:
    """Learn insulting terms and the weight of clause scores from up to
    ``max_rows`` labelled documents.

    Terms are counted on one half of them and clause scores are weighted on
    the other, so terms that fit by chance get no credit.  The model keeps the
    5,000 strongest terms of that sample.  Without labelled
    documents the seed words count and every score is low.
    """
    sample = labelled_sample(docs, labels, label_col, id_col, text_col, max_rows).select(
        "text", "label", (F.pmod(F.crc32(F.coalesce("text", F.lit(""))), F.lit(2)) == 0).alias("terms"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label > 0)].update(_terms(text) | {""})
        yield pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[0].keys() | seen[1].keys()],
                           columns=["term", "toxic", "clean"])

    counted = sample.where("terms").select("text", "label").mapInPandas(count, "term string, toxic long, clean long")
    counted = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counted = counted.where("toxic >= 6 or term = ''").toPandas()
    size = counted[counted["term"] == ""]
    insults = learn_insults(counted[counted["term"] != ""], int(size["toxic"].sum()), int(size["clean"].sum()))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = WordClasses(insults)
        for batch in batches:
            yield pd.DataFrame({"x": [_evidence(t, classes) for t in batch["text"]], "y": batch["label"]})

    rows = sample.where("not terms").select("text", "label").mapInPandas(measure, "x array<double>, y int").toPandas()
    rows = rows.assign(key=rows["x"].map(tuple)).sort_values(["key", "y"])
    # One clear made-up example on each side keeps the weights finite on tiny samples.
    x = np.array([*rows["x"].tolist(), _evidence("you idiot. you moron. stupid scum.", WordClasses(insults)), _evidence("", WordClasses({}))], float)
    return ToxicityModel(insults, fit_weights(x, np.array([*(rows["y"] > 0), 1, 0], float)))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classes = WordClasses(model.insults)
        for texts in batches:
            yield pd.Series(model.predict(texts, classes), dtype=float)

    return score(text)
