"""Tag toxic words with a linear-chain conditional random field and score documents.

Labels mark whole documents.  Words and word beginnings that stand in many toxic and
(almost) no clean documents label the tokens; the field then learns from those tokens
how likely a word of any form is toxic next to its neighbours.  With two states, both
passes of forward-backward reduce to one ratio per token, so thousands of token runs
are worked off side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navpanel.llm.words import ALPHANUMERIC, prefix, scan, slices, suffix, text_bytes, whole

#: Hash buckets of the word features.
BUCKETS = 1 << 18
#: A document is tagged in runs of this many words, which cover all of it.
RUN = 64
#: Bytes of text that are tagged at a time.
SLICE = 1 << 20
#: Forms of a word that the field looks at.
FORMS = (whole, prefix(4), prefix(5), prefix(6), suffix(4))
#: Log-likelihood ratio from which a word form can explain toxic documents.
EVIDENCE = 8.0
#: The field learns from every run with a toxic token and from one in so many others.
CLEAN_RUNS = 4


def in_training_fold(key: Column) -> Column:
    """Two thirds of all ids, chosen by the CRC-32 of the id as text."""
    return F.crc32(key.cast("string")) % 3 != 1


def _word_forms(column: pa.Array):
    """Start, end and form hashes (one row per form) of all words, and each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, hashes, firsts = scan(data, offsets, ALPHANUMERIC, FORMS)
    tagged = [h ^ np.uint64(0x9E3779B97F4A7C15 * (i + 1) & (1 << 64) - 1) for i, h in enumerate(hashes)]
    return starts, ends, np.stack(tagged), firsts


def _places(firsts: np.ndarray) -> tuple[np.ndarray, int]:
    """Place of each word in a table of runs, of which every text starts a new one."""
    counts = np.diff(firsts)
    runs = -(-counts // RUN)
    base = np.concatenate(([0], np.cumsum(runs)[:-1])) * RUN if len(runs) else runs
    return np.repeat(base - firsts[:-1], counts) + np.arange(firsts[-1] - firsts[0]), int(runs.sum())


@dataclass
class ToxicityField:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS))
    bias: float = -6.0
    #: Log weights of going from one state to the next: clean or toxic to clean or toxic.
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def _ratios(self, forms: np.ndarray, places: np.ndarray, runs: int):
        """Ratio of toxic to clean in each place: own evidence, from the left, from the right."""
        scores = np.full(runs * RUN, -30.0)
        scores[places] = np.clip(self.weights[forms].sum(axis=0) + self.bias, -30, 30)
        own = np.exp(scores).reshape(runs, RUN).T.copy()
        (cc, ct), (tc, tt) = np.exp(self.steps)
        left, right = np.empty_like(own), np.ones_like(own)
        left[0] = own[0]
        for i in range(1, RUN):
            left[i] = own[i] * (ct + left[i - 1] * tt) / (cc + left[i - 1] * tc)
        for i in range(RUN - 2, -1, -1):
            ahead = own[i + 1] * right[i + 1]
            right[i] = (tc + tt * ahead) / (cc + ct * ahead)
        return own, left, right

    def marginals(self, forms: np.ndarray, places: np.ndarray, runs: int) -> np.ndarray:
        """Probability that each word is toxic, given all words of its run."""
        _, left, right = self._ratios(forms, places, runs)
        odds = (left * right).T.ravel()[places]
        return odds / (1 + odds)

    def learn(self, forms: np.ndarray, places: np.ndarray, runs: int, toxic: np.ndarray, rounds: int = 30) -> None:
        """Climb the likelihood of the labelled tokens, each feature at its own pace."""
        target = np.zeros(runs * RUN)
        target[places] = toxic
        target = target.reshape(runs, RUN).T
        seen = np.array([[((target[:-1] == a) & (target[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        pace, step_pace, bias_pace = np.full(BUCKETS, 1.0), np.ones((2, 2)), 1.0
        for _ in range(rounds):
            own, left, right = self._ratios(forms, places, runs)
            odds = left * right
            missing = (target - odds / (1 + odds)).T.ravel()[places]
            slope = -0.01 * self.weights
            for form in forms:
                slope += np.bincount(form, weights=missing, minlength=BUCKETS)
            ahead = own[1:] * right[1:]
            both = np.exp(self.steps)[:, :, None, None] * np.array([[np.ones_like(ahead), ahead], [left[:-1], left[:-1] * ahead]])
            step_slope = seen - (both / both.sum(axis=(0, 1))).sum(axis=(2, 3))
            pace += slope**2
            step_pace += step_slope**2
            bias_pace += missing.sum() ** 2
            self.weights += slope / np.sqrt(pace)
            self.steps += 0.3 * step_slope / np.sqrt(step_pace)
            self.bias += 0.3 * missing.sum() / np.sqrt(bias_pace)


def _toxic_tokens(forms: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which tokens make their documents toxic.

    The word forms whose documents are toxic most surely come first and explain all toxic
    documents they stand in; others must earn their place from documents still open.  So
    words that merely stand beside toxic ones, as in many copies of one text, gain nothing.
    """
    tables = []
    for form in forms:
        order = np.argsort(form, kind="stable")
        value, of = form[order], document[order]
        once = np.concatenate(([True], (value[1:] != value[:-1]) | (of[1:] != of[:-1])))
        value, of = value[once], of[once]
        tables.append((value, of, np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))))
    marked, still_open, clean = np.zeros(len(document), bool), toxic == 1, toxic == 0
    while still_open.any():
        share, found = still_open.sum() / (still_open | clean).sum(), []
        for value, of, first in tables:
            bad = np.add.reduceat(still_open[of], first, dtype=float)
            good = np.add.reduceat(clean[of], first, dtype=float)
            total = np.maximum(bad + good, 1)
            evidence = bad * np.log(np.maximum(bad / total / share, 1e-9)) + good * np.log(np.maximum(good / total / (1 - share + 1e-9), 1e-9))
            found.append((value[first], np.where(bad > 9 * good, evidence, 0)))
        least = max(EVIDENCE, 0.7 * max(evidence.max() for _, evidence in found))
        chosen = np.concatenate([value[evidence >= least] for value, evidence in found])
        if not len(chosen):
            break
        marked |= np.isin(forms, chosen).any(axis=0) & (toxic[document] == 1)
        still_open[document[marked]] = False
    return marked


def train(labelled: DataFrame, documents: int = 4000) -> ToxicityField:
    """Learn from up to about ``documents`` labelled rows (``text``, ``toxic``), chosen by a hash.

    Rows with a null text or label are left out.  If only one label occurs, every text
    scores near 0.
    """
    rows = labelled.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int"))
    share = min(1.0, documents / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).orderBy(F.xxhash64("text")).toArrow()
    return learn_from(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def learn_from(texts: pa.Array, toxic: np.ndarray) -> ToxicityField:
    """Label the tokens of labelled texts, then fit the field to them."""
    model = ToxicityField()
    if not len(toxic) or toxic.min() == toxic.max():
        return model
    _, _, forms, firsts = _word_forms(texts)
    document = np.repeat(np.arange(len(toxic)), np.diff(firsts))
    marked = _toxic_tokens(forms, document, toxic)
    places, runs = _places(firsts)
    chosen = np.arange(runs) % CLEAN_RUNS == 0
    chosen[places[marked] // RUN] = True
    kept = chosen[places // RUN]
    places = (np.cumsum(chosen) - 1)[places[kept] // RUN] * RUN + places[kept] % RUN
    model.learn((forms[:, kept] & np.uint64(BUCKETS - 1)).astype(np.int64), places, int(chosen.sum()), marked[kept])
    return model


def _scores(model: ToxicityField, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's score, then the chance of each word, its byte range and each text's first word."""
    starts, ends, forms, firsts = _word_forms(texts)
    places, runs = _places(firsts)
    chances = model.marginals((forms & np.uint64(BUCKETS - 1)).astype(np.int64), places, runs)
    scores = np.zeros(len(texts))
    filled = np.flatnonzero(np.diff(firsts))
    if len(filled):
        scores[filled] = np.maximum.reduceat(chances, firsts[filled])
    return scores, chances, starts, ends, firsts


def toxicity(documents: DataFrame, model: ToxicityField) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of every row, from its whole text alone.

    The score (0 to 1) is the highest probability of any word to be toxic.  ``spans`` has
    the character offsets of all words that are more likely toxic than not.  Texts that
    are null or have no words score 0.  Repeated rows get equal results, other columns
    are ignored, and an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, size=SLICE) for b in batches):
            scores, chances, starts, ends, firsts = _scores(shared.value, batch["text"])
            data, offsets = text_bytes(batch["text"])
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(scores > 0.5):
                found = firsts[i] + np.flatnonzero(chances[firsts[i] : firsts[i + 1]] > 0.5)
                characters = np.concatenate(([0], np.cumsum((data[offsets[i] : offsets[i + 1]] & 0xC0) != 0x80)))
                spans[i] = [{"start": int(characters[starts[w] - offsets[i]]), "end": int(characters[ends[w] - offsets[i]])} for w in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(spans, span)], ["doc_id", "score", "spans"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(score, "doc_id long, score double, spans array<struct<start:long,end:long>>")


def without_toxic(documents: DataFrame, model: ToxicityField, threshold: float = 0.7) -> DataFrame:
    """Remove the rows whose text scores ``threshold`` or more; all columns stay.

    Rows are dropped where they are scored, so texts are neither joined nor shuffled and
    rows that share a doc_id are judged each by its own text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, size=SLICE) for b in batches):
            yield batch.filter(pa.array(_scores(shared.value, batch["text"])[0] < threshold))

    return documents.mapInArrow(keep, documents.schema)
